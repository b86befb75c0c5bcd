"""Figures on where all members come from: an extract safe to publish, and estimates that include unknown countries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.time import utc_year
from geocount.session import checkpoint_dir

TRAITS = ("country", "site_id", "joined")
# What each round of the extract shows, from the most detail to none.
ROUNDS = {"all": TRAITS, "country_year": ("country", "joined"), "country": ("country",), "none": ()}


def _with_year(directory: DataFrame, members: DataFrame) -> DataFrame:
    """The directory's profiles with ``joined``, the year in which their id was first created."""
    years = members.groupBy(F.col("id").alias("_id")).agg(utc_year(F.min("creation_date")).alias("joined"))
    return directory.join(years, F.col("id") == F.col("_id")).select("account_id", *TRAITS)


def anonymous_extract(directory: DataFrame, members: DataFrame, k: int = 3) -> DataFrame:
    """Numbers of profiles by country, site and year of joining, in groups of more than ``k`` accounts.

    ``directory`` holds current profiles with their country.  Profiles whose
    group is too small go on to the next round, which withholds one trait more
    (a withheld trait is null).  A profile is counted in one group at most, and
    those that are still too few when all traits are withheld in none.
    """
    checkpoint_dir(members.sparkSession)
    left = _with_year(directory, members).groupBy(*TRAITS, "account_id").agg(F.count("*").alias("n")).checkpoint()
    published = []
    for level, shown in ROUNDS.items():
        # An account has one row for each set of traits, so only rounds that withhold some can meet it twice.
        accounts = F.count("account_id") if shown == TRAITS else F.count_distinct("account_id")
        groups = left.groupBy(*shown).agg(F.sum("n").alias("profiles"), accounts.alias("accounts")).where(F.col("accounts") > k)
        traits = [F.col(t) if t in shown else F.lit(None).cast(left.schema[t].dataType).alias(t) for t in TRAITS]
        published.append(groups.select(F.lit(level).alias("level"), *traits, "profiles"))
        if shown:
            keys = groups.select(*[F.col(t).alias(f"_{t}") for t in shown])
            left = left.join(keys, reduce(lambda a, b: a & b, [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in shown]), "left_anti")
        if level == "all":
            left = left.checkpoint()  # at most k accounts are left of each group
    return reduce(DataFrame.unionByName, published)


def country_estimates(directory: DataFrame, members: DataFrame) -> DataFrame:
    """Per country, the current profiles ``known`` to come from it and how many of all are ``estimated`` to.

    Profiles without a country are shared out like the known ones of the same
    site and year of joining; where there are none, like those of the same site,
    and at last like all known ones.
    """
    counts = _with_year(directory, members).groupBy(*TRAITS).agg(F.count("*").alias("n"))
    counts = counts.select(
        *TRAITS, F.when(F.col("country").isNotNull(), F.col("n")).otherwise(0).alias("known"),
        F.when(F.col("country").isNull(), F.col("n")).otherwise(0).alias("open"),
    )
    share = F.lit(0.0)
    for step, group in enumerate((("site_id", "joined"), ("site_id",))):
        alike = Window.partitionBy(*group)
        counts = counts.withColumns({f"known{step}": F.sum("known").over(alike), f"open{step}": F.sum("open").over(alike)})
        share = share + F.when(F.col(f"known{step}") > 0, F.col("known") * F.col(f"open{step}") / F.col(f"known{step}")).otherwise(0.0)
        counts = counts.withColumn("open", F.when(F.col(f"known{step}") > 0, 0).otherwise(F.col("open")))
    countries = counts.groupBy("country").agg(F.sum("known").alias("known"), F.sum(share).alias("shares"), F.sum("open").alias("open"))
    everywhere = Window.partitionBy()  # one row per country
    rest = F.col("known") * F.sum("open").over(everywhere) / F.nullif(F.sum("known").over(everywhere), F.lit(0))
    return countries.select("country", "known", (F.col("known") + F.col("shares") + rest).alias("estimated")).where("country is not null")
