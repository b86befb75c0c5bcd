"""Spelling variants of locations: normalized groups, typo clusters, account-linked aliases, mojibake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.text import mojibake_repair, spelling_key
from geocount.operators.graph import bipartite_components, components
from geocount.operators.reports import located, matched_only, with_resolution
from geocount.session import checkpoint_dir

MIN_TYPO_KEY_LENGTH = 4


def _text_counts(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.col("location").isNotNull()).groupBy("location").agg(F.count(F.lit(1)).alias("n"))


def spelling_keys(profiles: DataFrame) -> DataFrame:
    """Distinct raw texts with their rows and spelling key (empty keys dropped)."""
    return (
        _text_counts(profiles)
        .withColumn("key", spelling_key("location"))
        .where(F.length("key") > 0)
    )


def location_spelling_groups(profiles: DataFrame) -> DataFrame:
    """Per spelling key: distinct raw spellings, rows, and the most common spelling."""
    keyed = spelling_keys(profiles)
    return keyed.groupBy("key").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.sum("n").cast("bigint").alias("profiles"),
        F.min(F.struct((-F.col("n")).alias("n"), "location")).getField("location").alias("top_spelling"),
    )


def location_suggestions(profiles: DataFrame, k: int = 5, threshold: int = 3, rules=None) -> DataFrame:
    """For everything a member may have typed so far, the ``k`` most used spellings that a rule resolves.

    A spelling is offered if its group has more than ``threshold`` profiles.
    Every beginning of the group's key is a ``prefix``; look up what was typed
    by its own key.  Spark keeps only ``k`` rows of a prefix per task before
    they are shuffled, so short prefixes stay cheap.
    """
    groups = location_spelling_groups(profiles).where(F.col("profiles") > threshold)
    offered = matched_only(groups, rules, "top_spelling").select("key", F.col("top_spelling").alias("location"), "profiles")
    typed = offered.withColumn("prefix", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))))
    best = Window.partitionBy("prefix").orderBy(F.col("profiles").desc(), "key")
    return typed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("prefix", "rank", "location", "profiles")


def one_edit_links(keys: DataFrame, min_length: int = MIN_TYPO_KEY_LENGTH) -> DataFrame:
    """Pairs ``src, dst`` of keys at edit distance exactly 1, as a star per shared variant.

    Every key yields its deletion variants (key minus one code point, with
    the position).  Two keys of equal length differing in one position share
    (variant, position); a key one code point longer than another has that
    other key among its variants.  Keys sharing a (variant, position) are all
    within one substitution of each other, so each is linked only to the
    smallest of them: links grow with the number of keys, not their pairs.
    """
    k = keys.select("key").where(F.length("key") >= min_length).distinct()
    variants = k.select(
        "key",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.length("key")),
                lambda p: F.concat(F.substring("key", 1, p - 1), F.substring("key", p + 1, 1 << 30)),
            )
        ).alias("pos", "variant"),
    )
    group_min = Window.partitionBy("variant", "pos")
    substitutions = (
        variants.withColumn("_hub", F.min("key").over(group_min))
        .where(F.col("key") != F.col("_hub"))
        .select(F.col("key").alias("src"), F.col("_hub").alias("dst"))
    )
    insertions = variants.join(k.select(F.col("key").alias("variant")), "variant").select(
        F.col("key").alias("src"), F.col("variant").alias("dst")
    )
    return substitutions.unionByName(insertions).distinct()


def near_duplicate_location_clusters(profiles: DataFrame) -> DataFrame:
    """Per spelling key: its typo cluster (smallest key linked by one-edit chains) and rows."""
    keyed = spelling_keys(profiles).groupBy("key").agg(F.sum("n").cast("bigint").alias("profiles"))
    # Keys come from a Python UDF; materialize them once so the iterations
    # below reuse them instead of recomputing the UDF.
    checkpoint_dir(keyed.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    clusters = components(keyed.select(F.col("key").alias("node")), one_edit_links(keyed))
    return keyed.join(clusters.select(F.col("node").alias("key"), F.col("component").alias("cluster")), "key").select(
        "key", "cluster", "profiles"
    )


def location_alias_components(profiles: DataFrame) -> DataFrame:
    """Per distinct located text: the component of texts linked through shared accounts, and its size."""
    texts = located(profiles).select("location").distinct()
    memberships = located(profiles).where(F.col("account_id").isNotNull()).select("location", "account_id")
    linked = bipartite_components(memberships, "location", "account_id")
    nodes = texts.join(linked, "location", "left").select(
        "location", F.coalesce(F.col("component"), F.col("location")).alias("component")
    )
    # Shared accounts tend to join most texts into one component: its rows are
    # counted map-side, and the join back may split them.
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return nodes.join(sizes, "component").select("location", "component", "size")


def infer_country_via_aliases(profiles: DataFrame, rules=None) -> DataFrame:
    """For unmatched texts, the country most held (by rows) by matched texts of their component."""
    comps = location_alias_components(profiles).select("location", "component")
    counts = with_resolution(located(profiles).groupBy("location").agg(F.count(F.lit(1)).alias("n")), rules)
    nodes = comps.join(counts.select("location", "n", F.col("rule.label").alias("country")), "location")
    support = (
        nodes.where(F.col("country").isNotNull())
        .groupBy("component", "country")
        .agg(F.sum("n").alias("support"))
    )
    winner = support.groupBy("component").agg(F.min(F.struct((-F.col("support")).alias("less"), "country")).alias("top")).select(
        "component", F.col("top.country").alias("inferred_country"), (-F.col("top.less")).alias("support")
    )
    return (
        nodes.where(F.col("country").isNull())
        .join(winner, "component", "left")
        .select(
            "location",
            "inferred_country",
            F.coalesce(F.col("support"), F.lit(0)).cast("bigint").alias("support"),
        )
    )


def mojibake_location_repair(profiles: DataFrame) -> DataFrame:
    """Distinct non-ASCII texts that are UTF-8 decoded with a single-byte code page, repaired."""
    texts = _text_counts(profiles).where(~F.col("location").rlike(r"\A[\x00-\x7F]*\z"))
    fixed = texts.withColumn("_fix", mojibake_repair("location")).where(F.col("_fix.repaired").isNotNull())
    return fixed.select(
        "location",
        F.col("_fix.repaired").alias("repaired"),
        F.col("_fix.encoding").alias("encoding"),
        F.col("n").cast("bigint").alias("profiles"),
    )
