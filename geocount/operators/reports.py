"""Reports over profiles whose locations are resolved to countries.

All reports follow one plan shape.  Rows are first aggregated to the grain
the report needs *including the raw location text* (partial aggregation runs
map-side, so a location held by a third of all rows costs one row per task).
The winning rule is then found once per pre-aggregated row with the compiled
rule expression, which needs no join and no shuffle.  A last aggregation by
the resolved value finishes the report.  Counting before resolving is exact
because the label depends on the location text alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.time import utc_year
from geocount.functions.location import is_blank, is_comma_only, is_located, suffix_token
from geocount.gazetteer import NO_TIER, TIER_NAMES
from geocount.operators.resolve import RuleSet, annotate

RESOLVED = "resolved"


def _rules(rules: RuleSet | DataFrame | None) -> RuleSet | DataFrame:
    return RuleSet.default() if rules is None else rules


def located(df: DataFrame, location: str = "location") -> DataFrame:
    """Rows whose location is not null and not zero-length; blanks stay."""
    return df.where(is_located(location))


def with_resolution(df: DataFrame, rules=None, location: str = "location") -> DataFrame:
    """Add ``rule`` (winning rule struct or null) and ``resolved`` (label, else the raw text)."""
    out = annotate(df, location, _rules(rules), into="rule")
    return out.withColumn(RESOLVED, F.coalesce(F.col("rule.label"), F.col(location)))


def matched_only(df: DataFrame, rules=None, location: str = "location") -> DataFrame:
    """Rows whose location some rule matches, with ``country`` = that rule's label."""
    out = annotate(df, location, _rules(rules), into="rule")
    return out.where(F.col("rule").isNotNull()).withColumn("country", F.col("rule.label"))


def location_counts(profiles: DataFrame, rules=None) -> DataFrame:
    """Rows per resolved location, no threshold: ``location, count``."""
    per_text = located(profiles).groupBy("location").agg(F.count(F.lit(1)).alias("n"))
    return (
        with_resolution(per_text, rules)
        .groupBy(RESOLVED)
        .agg(F.sum("n").alias("count"))
        .select(F.col(RESOLVED).alias("location"), F.col("count").cast("bigint").alias("count"))
    )


def country_report(profiles: DataFrame, rules=None, threshold: int = 3) -> DataFrame:
    """Rows per resolved location, keeping groups with more than ``threshold`` rows.

    The threshold applies after the final sum, never to partial counts.
    """
    return location_counts(profiles, rules).where(F.col("count") > F.lit(threshold))


def located_profile_count(profiles: DataFrame) -> DataFrame:
    """One row, ``count``: profile rows with a non-empty location, repeats included."""
    return located(profiles).agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def normalized_profiles(profiles: DataFrame, rules=None) -> DataFrame:
    """One row per located input row: ``id, location, country``.

    Resolution runs per row inside generated code, so rows are never shuffled
    and a hot location cannot skew the job.
    """
    return with_resolution(located(profiles), rules).select(
        "id", "location", F.col(RESOLVED).alias("country")
    )


def location_resolution(profiles: DataFrame, rules=None) -> DataFrame:
    """Per distinct raw text: the winning rule's label and tier (or ``none``), and its rows."""
    per_text = located(profiles).groupBy("location").agg(F.count(F.lit(1)).alias("profiles"))
    return with_resolution(per_text, rules).select(
        "location",
        F.col("rule.label").alias("label"),
        F.coalesce(F.col("rule.tier"), F.lit(NO_TIER)).alias("tier"),
        F.col("profiles").cast("bigint").alias("profiles"),
        F.col("rule.priority").alias("priority"),
    )


def tier_win_counts(profiles: DataFrame, rules=None) -> DataFrame:
    """Rows and distinct texts won by each tier, every tier listed, ``none`` included."""
    spark = profiles.sparkSession
    per_tier = location_resolution(profiles, rules).groupBy("tier").agg(
        F.sum("profiles").alias("profiles"), F.count(F.lit(1)).alias("distinct_locations")
    )
    tiers = spark.createDataFrame([(t,) for t in (*TIER_NAMES, NO_TIER)], "tier string")
    return tiers.join(per_tier, "tier", "left").select(
        "tier",
        F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"),
        F.coalesce("distinct_locations", F.lit(0)).cast("bigint").alias("distinct_locations"),
    )


def rule_hit_counts(profiles: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Rows and distinct texts won by every rule, rules that never win included."""
    rule_set = rules or RuleSet.default()
    per_rule = (
        location_resolution(profiles, rule_set)
        .where(F.col("priority").isNotNull())
        .groupBy("priority")
        .agg(F.sum("profiles").alias("profiles"), F.count(F.lit(1)).alias("distinct_locations"))
    )
    table = rule_set.to_dataframe(profiles.sparkSession).select("priority", "tier", "term")
    return table.join(per_rule, "priority", "left").select(
        "priority",
        "tier",
        "term",
        F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"),
        F.coalesce("distinct_locations", F.lit(0)).cast("bigint").alias("distinct_locations"),
    )


def top_k(df: DataFrame, k: int, order: list[Column], partition: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``, overall or per partition key, with ``rank`` 1..k.

    Overall, Spark keeps a bounded heap per task (``TakeOrderedAndProject``)
    before one final merge, so no task sees all rows.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def unmatched_location_ranking(profiles: DataFrame, k: int = 100, rules=None) -> DataFrame:
    """The ``k`` most frequent texts that no rule matches: ``rank, location, profiles``."""
    unmatched = location_resolution(profiles, rules).where(F.col("label").isNull())
    ranked = top_k(unmatched, k, [F.col("profiles").desc(), F.col("location").asc()])
    return ranked.select(F.col("rank").cast("int"), "location", "profiles")


def unmatched_suffix_tokens(profiles: DataFrame, k: int = 100, rules=None) -> DataFrame:
    """The ``k`` most frequent last tokens of unmatched texts that have a comma."""
    per_text = (
        profiles.where(F.col("location").isNotNull() & (F.instr("location", ",") > 0))
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tokens = (
        with_resolution(per_text, rules)
        .where(F.col("rule").isNull())
        .withColumn("token", suffix_token("location"))
        .where(F.length("token") > 0)
        .groupBy("token")
        .agg(F.sum("n").alias("profiles"), F.count(F.lit(1)).alias("distinct_locations"))
    )
    ranked = top_k(tokens, k, [F.col("profiles").desc(), F.col("token").asc()])
    return ranked.select(
        F.col("rank").cast("int"),
        "token",
        F.col("profiles").cast("bigint"),
        F.col("distinct_locations").cast("bigint"),
    )


def unparseable_location_rows(profiles: DataFrame) -> DataFrame:
    """Rows whose location is made only of commas, kept with ``id`` and ``location``."""
    return profiles.where(is_comma_only("location")).select("id", "location")


def country_report_by_site(profiles: DataFrame, sites: DataFrame, rules=None, threshold: int = 3) -> DataFrame:
    """Rows per (site, resolved location) above ``threshold``, with the site name."""
    per_text = located(profiles).groupBy("site_id", "location").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        with_resolution(per_text, rules)
        .groupBy("site_id", RESOLVED)
        .agg(F.sum("n").alias("count"))
        .where(F.col("count") > F.lit(threshold))
    )
    names = sites.select("site_id", "site_name")
    return counts.join(names, "site_id", "left").select(
        F.col("site_id").cast("int"),
        "site_name",
        F.col(RESOLVED).alias("location"),
        F.col("count").cast("bigint"),
    )


def top_countries_per_site(profiles: DataFrame, k: int = 10, rules=None) -> DataFrame:
    """Per site, the ``k`` resolved locations with most rows, ranked without ties."""
    per_text = located(profiles).groupBy("site_id", "location").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        with_resolution(per_text, rules)
        .groupBy("site_id", RESOLVED)
        .agg(F.sum("n").alias("profiles"))
    )
    ranked = top_k(counts, k, [F.col("profiles").desc(), F.col(RESOLVED).asc()], partition=["site_id"])
    return ranked.select(
        F.col("site_id").cast("int"),
        F.col("rank").cast("int"),
        F.col(RESOLVED).alias("location"),
        F.col("profiles").cast("bigint"),
    )


def country_share(profiles: DataFrame, rules=None) -> DataFrame:
    """Each resolved location's rows and share of all located rows.

    The denominator is a scalar subquery, so no window over the whole result
    (which would run in one task) and no job of its own is needed.
    """
    counts = location_counts(profiles, rules)
    total = located_profile_count(profiles).scalar()
    return counts.select(
        "location",
        F.col("count").alias("profiles"),
        (F.col("count") / F.nullif(total, F.lit(0).cast("long"))).cast("double").alias("share"),
    )


def country_site_rollup(profiles: DataFrame, rules=None) -> DataFrame:
    """Counts per (site, location), per location and overall, tagged by ``level``."""
    per_text = located(profiles).groupBy("site_id", "location").agg(F.count(F.lit(1)).alias("n"))
    # a row that counts nothing gives the overall level even without profiles
    nothing = profiles.sparkSession.range(1).select(
        F.lit(None).cast("int").alias("site_id"), F.lit(None).cast("string").alias("location"), F.lit(0).cast("long").alias("n")
    )
    rolled = (
        with_resolution(per_text.unionByName(nothing), rules)
        .rollup(RESOLVED, "site_id")
        .agg(F.sum("n").alias("profiles"), F.grouping_id().alias("_gid"))
        .where((F.col("profiles") > 0) | (F.col("_gid") == 3))
    )
    level = (
        F.when(F.col("_gid") == 0, "site_location").when(F.col("_gid") == 1, "location").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        F.col("site_id").cast("int"),
        F.col(RESOLVED).alias("location"),
        F.col("profiles").cast("bigint"),
    )


def signups_by_country_year(profiles: DataFrame, rules=None) -> DataFrame:
    """Distinct new profiles per (creation year, resolved location), with running totals."""
    ids = located(profiles).select(utc_year("creation_date").alias("year"), "location", "id")
    counts = (
        with_resolution(ids, rules)
        .groupBy("year", RESOLVED)
        .agg(F.countDistinct("id").alias("profiles"))
    )
    running = Window.partitionBy(RESOLVED).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        F.col("year").cast("int"),
        F.col(RESOLVED).alias("location"),
        F.col("profiles").cast("bigint"),
        F.sum("profiles").over(running).cast("bigint").alias("cumulative_profiles"),
    )


def country_rank_by_year(profiles: DataFrame, rules=None) -> DataFrame:
    """Matched countries ranked by distinct new profiles per year, with last year's rank."""
    ids = (
        profiles.where(F.col("location").isNotNull())
        .select(utc_year("creation_date").alias("year"), "location", "id")
        .distinct()
    )
    counts = (
        matched_only(ids, rules)
        .groupBy("year", "country")
        .agg(F.countDistinct("id").alias("profiles"))
    )
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("profiles").desc()))
    )
    previous = ranked.select(
        (F.col("year") + 1).alias("year"), "country", F.col("rank").alias("previous_rank")
    )
    return ranked.join(previous, ["year", "country"], "left").select(
        F.col("year").cast("int"),
        "country",
        F.col("profiles").cast("bigint"),
        F.col("rank").cast("int"),
        F.col("previous_rank").cast("int"),
    )


def distinct_accounts_per_country(profiles: DataFrame, rules=None) -> DataFrame:
    """Distinct accounts and distinct profile ids per resolved location."""
    pairs = located(profiles).select("location", "account_id", "id")
    return (
        with_resolution(pairs, rules)
        .groupBy(RESOLVED)
        .agg(
            F.countDistinct("account_id").alias("accounts"),
            F.countDistinct("id").alias("profiles"),
        )
        .select(
            F.col(RESOLVED).alias("location"),
            F.col("accounts").cast("bigint"),
            F.col("profiles").cast("bigint"),
        )
    )


def _account_countries(profiles: DataFrame, rules=None) -> DataFrame:
    rows = (
        profiles.where(F.col("account_id").isNotNull() & F.col("location").isNotNull())
        .select("account_id", "location", "id")
        .distinct()
    )
    return matched_only(rows, rules).select("account_id", "country", "id")


def account_home_country(profiles: DataFrame, rules=None) -> DataFrame:
    """Each account's home country: held by most of its distinct profiles, ties to the smallest name."""
    used = _account_countries(profiles, rules)
    per_country = used.groupBy("account_id", "country").agg(F.countDistinct("id").alias("n"))
    best = Window.partitionBy("account_id").orderBy(F.col("n").desc(), F.col("country").asc())
    home = (
        per_country.withColumn("_r", F.row_number().over(best))
        .groupBy("account_id")
        .agg(
            F.max(F.when(F.col("_r") == 1, F.col("country"))).alias("home_country"),
            F.count(F.lit(1)).cast("int").alias("countries"),
        )
    )
    profiles_per_account = used.groupBy("account_id").agg(F.countDistinct("id").alias("profiles"))
    return home.join(profiles_per_account, "account_id").select(
        F.col("account_id").cast("bigint"),
        "home_country",
        F.col("profiles").cast("bigint"),
        "countries",
    )


def account_country_conflicts(profiles: DataFrame, rules=None) -> DataFrame:
    """Accounts whose matched profiles resolve to two or more countries.

    The collected set per account holds at most one entry per label, so it
    is bounded by the rule table, not by the data.
    """
    used = _account_countries(profiles, rules).select("account_id", "country").distinct()
    return (
        used.groupBy("account_id")
        .agg(F.array_sort(F.collect_set("country")).alias("countries"))
        .withColumn("n_countries", F.size("countries").cast("int"))
        .where(F.col("n_countries") >= 2)
        .select(F.col("account_id").cast("bigint"), "countries", "n_countries")
    )


def reputation_by_country(profiles: DataFrame, rules=None) -> DataFrame:
    """Rows, total, mean and maximum reputation per resolved location."""
    per_text = (
        located(profiles)
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("reputation").alias("total"),
            F.max("reputation").alias("top"),
        )
    )
    return (
        with_resolution(per_text, rules)
        .groupBy(RESOLVED)
        .agg(F.sum("n").alias("profiles"), F.sum("total").alias("total"), F.max("top").alias("top"))
        .select(
            F.col(RESOLVED).alias("location"),
            F.col("profiles").cast("bigint"),
            F.col("total").cast("bigint").alias("total_reputation"),
            (F.col("total") / F.col("profiles")).cast("double").alias("mean_reputation"),
            F.col("top").cast("bigint").alias("max_reputation"),
        )
    )


def country_by_site_language(profiles: DataFrame, sites: DataFrame, rules=None) -> DataFrame:
    """Matched rows per (site language, country) and the distinct sites involved.

    The site dimension joins the pre-aggregated counts, not the rows; adaptive
    execution broadcasts it when its measured size is small.
    """
    per_text = (
        profiles.where(F.col("location").isNotNull())
        .groupBy("site_id", "location")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_site = matched_only(per_text, rules).groupBy("site_id", "country").agg(F.sum("n").alias("n"))
    languages = sites.select("site_id", "language")
    return (
        per_site.join(languages, "site_id", "left")
        .groupBy("language", "country")
        .agg(F.sum("n").alias("profiles"), F.countDistinct("site_id").alias("sites"))
        .select(
            "language",
            "country",
            F.col("profiles").cast("bigint"),
            F.col("sites").cast("bigint"),
        )
    )


def location_quality_by_site(profiles: DataFrame, rules=None) -> DataFrame:
    """Per site, rows in each location category: null, empty, blank, comma-only, matched, unmatched."""
    per_text = profiles.groupBy("site_id", "location").agg(F.count(F.lit(1)).alias("n"))
    loc = F.col("location")
    annotated = annotate(per_text, "location", _rules(rules), into="rule")
    category = (
        F.when(loc.isNull(), "null_location")
        .when(F.length(loc) == 0, "empty_location")
        .when(is_blank(loc), "blank_location")
        .when(is_comma_only(loc), "comma_only")
        .when(F.col("rule").isNotNull(), "matched")
        .otherwise("unmatched")
    )
    names = ["null_location", "empty_location", "blank_location", "comma_only", "matched", "unmatched"]
    cat = annotated.withColumn("_cat", category)
    return cat.groupBy("site_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        *[F.sum(F.when(F.col("_cat") == name, F.col("n")).otherwise(0)).cast("bigint").alias(name) for name in names],
    ).select(F.col("site_id").cast("int"), "rows", *names)


def spellings_per_country(profiles: DataFrame, rules=None) -> DataFrame:
    """Per matched country: distinct raw spellings, rows, and the most common spelling."""
    per_text = (
        profiles.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        matched_only(per_text, rules)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("spellings"),
            F.sum("n").cast("bigint").alias("profiles"),
            F.min(F.struct((-F.col("n")).alias("n"), "location"))["location"].alias("top_spelling"),
        )
    )


def site_internationality(profiles: DataFrame, rules=None) -> DataFrame:
    """Per site: matched rows, distinct countries, top country, its share and the squared-share sum."""
    per_text = (
        profiles.where(F.col("location").isNotNull())
        .groupBy("site_id", "location")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_country = matched_only(per_text, rules).groupBy("site_id", "country").agg(F.sum("n").alias("n"))
    site = Window.partitionBy("site_id")
    best = Window.partitionBy("site_id").orderBy(F.col("n").desc(), F.col("country").asc())
    shares = (
        per_country.withColumn("_total", F.sum("n").over(site))
        .withColumn("_r", F.row_number().over(best))
        .withColumn("_share", F.col("n") / F.col("_total"))
    )
    return shares.groupBy("site_id").agg(
        F.max("_total").cast("bigint").alias("located"),
        F.count(F.lit(1)).cast("bigint").alias("countries"),
        F.max(F.when(F.col("_r") == 1, F.col("country"))).alias("top_country"),
        F.max(F.when(F.col("_r") == 1, F.col("_share"))).cast("double").alias("top_share"),
        F.sum(F.col("_share") * F.col("_share")).cast("double").alias("concentration"),
    ).select(F.col("site_id").cast("int"), "located", "countries", "top_country", "top_share", "concentration")


def active_country_report(profiles: DataFrame, since, rules=None, threshold: int = 3) -> DataFrame:
    """Distinct recently active profiles per resolved location, above ``threshold``.

    ``since`` is a timestamp (or a string Spark can cast); rows last seen
    before it are left out.
    """
    recent = located(profiles).where(F.col("last_access_date") >= F.lit(since).cast("timestamp"))
    pairs = recent.select("location", "id")
    return (
        with_resolution(pairs, rules)
        .groupBy(RESOLVED)
        .agg(F.countDistinct("id").alias("active_profiles"))
        .where(F.col("active_profiles") > F.lit(threshold))
        .select(F.col(RESOLVED).alias("location"), F.col("active_profiles").cast("bigint"))
    )


def sampled_country_report(profiles: DataFrame, fraction: float = 0.05, seed: int = 17, rules=None) -> DataFrame:
    """Estimated rows per resolved location from a Bernoulli row sample.

    Each row is kept independently with probability ``fraction``; counts are
    scaled back by ``1 / fraction``.
    """
    sample = profiles.sample(withReplacement=False, fraction=fraction, seed=seed)
    return location_counts(sample, rules).select(
        "location", (F.col("count") / F.lit(fraction)).cast("double").alias("estimated_count")
    )
