"""Recommend sites to accounts by the sites that similar accounts use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def site_recommendations(profiles: DataFrame, sites: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` open sites that fit each account's sites best: ``account_id, rank, site_id, score``.

    ``profiles`` holds current profiles with ``account_id`` and ``site_id``.
    Two sites are as similar as the share of accounts they have in common
    (the cosine of their sets of accounts), and a candidate's score is the sum
    over the account's sites.  Accounts without a candidate above 0 have no row.

    Accounts with the same set of sites get the same answer, so everything is
    computed once per set.  A set has at most as many members as ``sites``.
    """
    accounts = (
        profiles.where("account_id is not null and site_id is not null")
        .groupBy("account_id").agg(F.array_sort(F.collect_set("site_id")).alias("used"))
    )
    sets = accounts.groupBy("used").agg(F.count("*").alias("n"))
    each = sets.select("used", "n", F.explode("used").alias("site"))
    users = each.groupBy("site").agg(F.sum("n").alias("users"))
    common = each.select("n", "site", F.explode("used").alias("other")).where("site != other").groupBy("site", "other").agg(F.sum("n").alias("common"))
    similar = (
        common.join(users, "site").join(users.select(F.col("site").alias("other"), F.col("users").alias("other_users")), "other")
        .select("site", "other", (F.col("common") / F.sqrt(F.col("users").cast("double") * F.col("other_users"))).alias("similarity"))
    )
    open_sites = sites.where("closed_at is null").select(F.col("site_id").alias("other"))
    scores = (
        each.join(similar.join(open_sites, "other"), "site").where(~F.array_contains("used", F.col("other")))
        .groupBy("used", "other").agg(F.sum("similarity").alias("score"))
    )
    best = Window.partitionBy("used").orderBy(F.round("score", 9).desc(), "other")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    answers = top.groupBy("used").agg(F.collect_list(F.struct("rank", F.col("other").alias("site_id"), "score")).alias("answers"))
    return accounts.join(answers, "used").select("account_id", F.inline("answers"))
