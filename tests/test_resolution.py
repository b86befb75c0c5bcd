"""Resolution of locations with the default and supplied rule tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from geocount.gazetteer import COUNTRIES, DEFAULT_TIERS, default_rule_rows, default_rule_table
from geocount.operators import reports as R
from geocount.operators.resolve import (
    RuleSet,
    RuleTableError,
    annotate,
    checked_rules,
    match_all,
)

from cases import GOLDEN


def profiles(spark, locations):
    return spark.createDataFrame([(i, loc) for i, loc in enumerate(locations)], "id bigint, location string")


def test_default_rule_table_shape():
    rows = default_rule_rows()
    assert len(rows) == 449
    assert len({r[0] for r in rows}) == 449
    per_tier = Counter(r[1] for r in rows)
    assert per_tier == {"M1": 112, "M2": 242, "M3": 59, "M4": 17, "M5": 7, "M6": 2, "M7": 3, "M8": 3,
                        "M9": 2, "M10": 1, "M11": 1}
    assert Counter(r[2] for r in rows) == {"suffix": 112, "contains": 337}
    assert [t[0] for t in DEFAULT_TIERS] == [f"M{i}" for i in range(1, 12)]


def test_golden_cases_label_and_tier(spark):
    df = profiles(spark, [c[0] for c in GOLDEN])
    got = {r["location"]: (r["label"], r["tier"]) for r in R.location_resolution(df).collect()}
    for location, expected, tier in GOLDEN:
        if tier == "dropped":
            assert location not in got
            continue
        label, got_tier = got[location]
        assert got_tier == tier, location
        assert (label if label is not None else location) == expected, location


def test_normalized_profiles_keeps_rows_and_ids(spark):
    df = profiles(spark, [c[0] for c in GOLDEN] * 3)
    out = R.normalized_profiles(df)
    kept = df.where(F.col("location").isNotNull() & (F.length("location") > 0))
    assert out.count() == kept.count()
    assert sorted(r[0] for r in out.select("id").collect()) == sorted(r[0] for r in kept.select("id").collect())
    expected = {c[0]: c[1] for c in GOLDEN if c[2] != "dropped"}
    for row in out.collect():
        assert row["country"] == expected[row["location"]]


def test_resolution_is_idempotent(spark):
    df = profiles(spark, [c[0] for c in GOLDEN])
    once = R.normalized_profiles(df).select("id", F.col("country").alias("location"))
    twice = R.normalized_profiles(once)
    assert sorted(twice.select("location", "country").collect()) == sorted(
        twice.select("location", F.col("location").alias("country")).collect()
    )


def test_country_sweep_changes_exactly_the_hidden_names(spark):
    df = profiles(spark, list(COUNTRIES))
    changed = {r["location"]: r["country"] for r in R.normalized_profiles(df).collect() if r["location"] != r["country"]}
    assert changed == {
        "Romania": "Oman",
        "Nigeria": "Niger",
        "Somalia": "Mali",
        "Dominican Republic": "Dominica",
        "Guinea-Bissau": "Guinea",
        "Papua New Guinea": "Guinea",
        "Congo, the Democratic Republic of the": "Congo",
        "France Metropolitan": "France",
        "Netherlands Antilles": "Netherlands",
        "South Georgia and the South Sandwich Islands": "Georgia",
        "United States Minor Outlying Islands": "United States",
    }


def test_report_scenarios(spark):
    df = profiles(spark, ["Japan"] * 3 + ["Spain"] * 4 + ["Reno, NV", "Seattle", "NYC", "united states"]
                  + ["Earth"] * 4 + ["earth"] * 3 + [None, ""])
    got = {r[0]: r[1] for r in R.country_report(df).collect()}
    assert got == {"Spain": 4, "United States": 4, "Earth": 4}


def test_report_counts_repeated_and_null_ids(spark):
    df = spark.createDataFrame([(1, "Spain"), (1, "Spain"), (None, "Spain"), (None, "Spain")], "id bigint, location string")
    assert [tuple(r) for r in R.country_report(df).collect()] == [("Spain", 4)]


def test_report_of_nothing_is_empty_with_schema(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "id bigint, location string")
    out = R.country_report(df)
    assert out.count() == 0
    assert out.columns == ["location", "count"]


def test_join_strategy_agrees_with_expression(spark, small_tables):
    members = spark.read.parquet(f"{small_tables}/members.parquet")
    texts = members.select("location").union(profiles(spark, [c[0] for c in GOLDEN]).select("location"))
    texts = texts.where(F.col("location").isNotNull() & (F.length("location") > 0)).distinct()
    rules = default_rule_table(spark)
    by_expr = annotate(texts, "location", RuleSet.default()).select("location", F.col("rule.priority").alias("p"))
    by_join = annotate(texts, "location", rules).select("location", F.col("rule.priority").alias("p"))
    assert sorted(by_expr.collect()) == sorted(by_join.collect())


def test_match_all_against_brute_force(spark):
    texts = [c[0] for c in GOLDEN if c[0]]
    rules = RuleSet.default()
    found = match_all(profiles(spark, texts).select("location"), default_rule_table(spark))
    got = {(r["location"], r["priority"]) for r in found.collect()}
    want = set()
    for text in texts:
        token = None
        if "," in text:
            parts = text.rstrip(",").split(",")
            token = parts[-1].strip("".join(chr(i) for i in range(33)))
        for rule in rules.rules:
            if rule.kind == "suffix" and token is not None and token == rule.term:
                want.add((text, rule.priority))
            if rule.kind == "contains" and rule.term.lower() in text.lower():
                want.add((text, rule.priority))
    assert got == want


def test_invalid_rule_table_is_refused_with_every_reason(spark):
    # Made-up rule rows, each broken in a different way.
    bad = spark.createDataFrame(
        [(1, "t", "suffix", "TX", "United States"), (1, "t", "contains", "x", "X"), (None, "t", "contains", "y", "Y"),
         (3, "t", "regex", "z", "Z"), (4, "t", "contains", "", "W"), (5, "t", "contains", "v", ""),
         (6, "t", "suffix", " NY", "United States"), (7, "t", "suffix", "A,B", "AB")],
        "priority int, tier string, kind string, term string, label string",
    )
    with pytest.raises(RuleTableError) as err:
        checked_rules(bad)
    reasons = sorted(((f[0], f[2]) for f in err.value.failures.collect()), key=str)
    assert reasons == sorted([(1, "repeated_priority"), (1, "repeated_priority"), (None, "null_priority"),
                              (3, "bad_kind"), (4, "empty_term"), (5, "empty_label"), (6, "unmatchable_suffix"),
                              (7, "unmatchable_suffix")], key=str)


def rows(df):
    return sorted(tuple(r) for r in df.collect())
