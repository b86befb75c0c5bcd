"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.operators.reports import RESOLVED, located, matched_only, with_resolution

# log2 of the HLL sketch size: 2^14 slots give a relative standard error of
# about 0.8%, so estimates stay well inside 5%.
HLL_LG_K = 14


def approx_distinct_accounts_per_country(profiles: DataFrame, rules=None) -> DataFrame:
    """Estimated distinct accounts per resolved location.

    One mergeable HLL sketch is built per raw location (map-side, small for
    rare texts), the texts are resolved, and the sketches of texts sharing a
    resolved value are unioned, so no exact set of accounts is ever held.
    """
    per_text = located(profiles).groupBy("location").agg(
        F.hll_sketch_agg("account_id", HLL_LG_K).alias("sketch")
    )
    return (
        with_resolution(per_text, rules)
        .groupBy(RESOLVED)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select(
            F.col(RESOLVED).alias("location"),
            F.hll_sketch_estimate("sketch").cast("double").alias("accounts_estimate"),
        )
    )


def approx_distinct_locations_per_site(profiles: DataFrame) -> DataFrame:
    """Estimated distinct raw location texts per site (byte-wise comparison)."""
    return located(profiles).groupBy("site_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("location", HLL_LG_K)).cast("double").alias("locations_estimate")
    ).select(F.col("site_id").cast("int"), "locations_estimate")


def reputation_quantiles_by_country(profiles: DataFrame, rules=None, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of reputation per matched country (rank error 1/accuracy)."""
    rows = matched_only(profiles.where(F.col("location").isNotNull()).select("location", "reputation"), rules)
    q = F.percentile_approx("reputation", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("country").agg(F.count(F.lit(1)).cast("bigint").alias("profiles"), q.alias("q")).select(
        "country",
        "profiles",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_locations(
    profiles: DataFrame, report_share: float = 0.01, error_share: float = 0.0005
) -> DataFrame:
    """Raw texts holding at least ``report_share`` of located rows, with bounded memory.

    One mergeable frequent-items sketch is built per task.  A sketch that tracks
    ``n`` texts errs by at most ``3.5 / n`` of all rows, so reporting estimates of
    at least ``report_share - error_share`` lists every text at the share and
    none below ``report_share - 2 * error_share``.
    """
    tracked = math.ceil(3.5 / error_share)
    most = math.ceil(1 / (report_share - 2 * error_share)) + 1  # no more texts than this can be reported
    found = located(profiles).agg(F.expr(f"approx_top_k(location, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return (
        found.select("n", F.inline("top").alias("location", "estimate"))
        .where(F.col("estimate") >= F.lit(report_share - error_share) * F.col("n"))
        .select("location", F.col("estimate").cast("double").alias("estimated_count"))
    )
