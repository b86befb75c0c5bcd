"""Hand-label jobs, spelling keys, typo links, components and estimates, against brute force."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from geocount.operators import labels as L
from geocount.operators import sketches as K
from geocount.operators import spelling as S
from geocount.operators.reports import country_share
from geocount.operators.graph import components

LABEL_SCHEMA = "label_id bigint, member_id bigint, location string, country string, labeler string, labeled_at timestamp"


def t(day):
    return dt.datetime(2026, 6, day)


def test_consensus_votes_and_ties(spark):
    # Made-up labels: member 1 has a clear majority, member 2 a tie broken by
    # the latest label, member 3 agrees it is not a place.
    rows = [
        (1, 1, "Paris", "France", "a", t(1)), (2, 1, "Paris", "France", "b", t(2)), (3, 1, "paris", "Spain", "c", t(9)),
        (4, 2, "Georgia", "Georgia", "a", t(1)), (5, 2, "Georgia, US", "United States", "b", t(5)),
        (6, 3, "Earth", None, "a", t(1)), (7, 3, "Earth", None, "b", t(2)),
    ]
    got = {r["member_id"]: tuple(r)[1:] for r in L.consensus_labels(spark.createDataFrame(rows, LABEL_SCHEMA)).collect()}
    assert got == {
        1: ("France", "Paris", 3, 2),
        2: ("United States", "Georgia, US", 2, 1),
        3: (None, "Earth", 2, 2),
    }


def test_labeler_agreement_matches_pair_enumeration(spark):
    rows = [
        (1, 1, "x", "A", "a", t(1)), (2, 1, "x", "A", "b", t(1)), (3, 1, "x", "B", "c", t(1)), (4, 1, "x", "A", "a", t(2)),
        (5, 2, "y", None, "a", t(1)), (6, 2, "y", None, "b", t(1)), (7, 3, "z", "C", "c", t(1)),
    ]
    df = spark.createDataFrame(rows, LABEL_SCHEMA)
    got = {r["labeler"]: (r["labels"], r["compared_pairs"], r["agreeing_pairs"]) for r in L.labeler_agreement(df).collect()}
    want = {}
    for lab in {r[4] for r in rows}:
        mine = [r for r in rows if r[4] == lab]
        compared = agreeing = 0
        for a, b in itertools.product(mine, rows):
            if a[1] == b[1] and b[4] != lab:
                compared += 1
                agreeing += a[3] == b[3]
        want[lab] = (len(mine), compared, agreeing)
    assert got == want


def test_rule_accuracy_counts(spark):
    rows = [
        (1, 1, "Paris, France", "France", "a", t(1)),
        (2, 2, "Austin", "United States", "a", t(1)),
        (3, 3, "Earth", "Mars", "a", t(1)),
        (4, 4, "Lyon, France", None, "a", t(1)),
    ]
    got = {r["country"]: tuple(r)[1:4] for r in L.rule_accuracy_vs_hand_labels(spark.createDataFrame(rows, LABEL_SCHEMA)).collect()}
    assert got == {"France": (1, 0, 0), "United States": (0, 0, 1), "Australia": (0, 1, 0), "Mars": (0, 0, 1)}


def test_spelling_key_law(spark):
    texts = ["Earth", "earth", " Earth ", "EARTH,,", "Ｅａｒｔｈ", "Straße", "STRASSE", "a​b", "a \t b", ",,", "  "]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "id bigint, location string")
    keys = {r["location"]: r["key"] for r in S.spelling_keys(df).collect()}
    assert keys["Earth"] == keys["earth"] == keys[" Earth "] == keys["EARTH,,"] == keys["Ｅａｒｔｈ"] == "earth"
    assert keys["Straße"] == keys["STRASSE"] == "strasse"
    assert keys["a​b"] == "a b" and keys["a \t b"] == "a b"
    assert ",," not in keys and "  " not in keys


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_one_edit_clusters_match_brute_force(spark):
    keys = ["london", "londn", "londom", "lodnon", "paris", "pariss", "parisss", "abc", "abd", "berlin", "berlim",
            "bertin", "munich", "münich", "xyzw", "xyz"]
    nodes = spark.createDataFrame([(k,) for k in keys], "key string")
    links = S.one_edit_links(nodes)
    got = components(nodes.select(F.col("key").alias("node")), links)
    got = {r["node"]: r["component"] for r in got.collect()}
    edges = [(a, b) for a, b in itertools.combinations(keys, 2)
             if len(a) >= 4 and len(b) >= 4 and levenshtein(a, b) == 1]
    assert got == union_find(keys, edges)


def test_alias_components_follow_shared_accounts(spark):
    rows = [(1, 10, "A"), (2, 10, "B"), (3, 11, "B"), (4, 11, "C"), (5, 12, "D"), (6, None, "E"), (7, 13, "F")]
    df = spark.createDataFrame(rows, "id bigint, account_id bigint, location string")
    got = {r["location"]: (r["component"], r["size"]) for r in S.location_alias_components(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1), "F": ("F", 1)}


def test_mojibake_examples(spark):
    df = spark.createDataFrame([(1, "MÃ¼nchen, Germany"), (2, "Mรฉxico"), (3, "München"), (4, "Plain")],
                               "id bigint, location string")
    got = {r["location"]: (r["repaired"], r["encoding"]) for r in S.mojibake_location_repair(df).collect()}
    assert got == {"MÃ¼nchen, Germany": ("München, Germany", "windows-1252"), "Mรฉxico": ("México", "windows-874")}


def test_estimates_within_bounds(spark, small_tables):
    members = spark.read.parquet(f"{small_tables}/members.parquet")
    located = members.where(F.col("location").isNotNull() & (F.length("location") > 0))
    exact_sites = {r[0]: r[1] for r in located.groupBy("site_id").agg(F.countDistinct("location")).collect()}
    for row in K.approx_distinct_locations_per_site(members).collect():
        assert abs(row["locations_estimate"] - exact_sites[row["site_id"]]) <= 0.05 * exact_sites[row["site_id"]]
    n = located.count()
    exact = {r[0]: r[1] for r in located.groupBy("location").count().collect()}
    top = {r["location"]: r["estimated_count"] for r in K.approx_top_locations(members).collect()}
    for text, c in exact.items():
        if c >= 0.01 * n:
            assert text in top
        if c < 0.005 * n:
            assert text not in top
    for text, est in top.items():
        assert abs(est - exact[text]) <= 0.001 * n


def test_suggest_new_rules_prefers_frequent_agreed_terms(spark):
    from geocount.operators.suggest import suggest_new_rules

    # Made-up profiles: "Glasgow, Scotland" is unmatched and frequent; labels agree it is the UK.
    members = spark.createDataFrame(
        [(i, "Glasgow, Scotland") for i in range(6)] + [(10 + i, "Zork") for i in range(5)] + [(20, "Paris")],
        "id bigint, location string",
    )
    labels = spark.createDataFrame(
        [(1, 0, "Glasgow, Scotland", "United Kingdom", "a", t(1)), (2, 1, "Edinburgh, Scotland", "United Kingdom", "a", t(1)),
         (3, 10, "Zork", None, "a", t(1)), (4, 11, "Zork", "Narnia", "b", t(1))],
        LABEL_SCHEMA,
    )
    rows = [tuple(r) for r in suggest_new_rules(members, labels, k=10).collect()]
    terms = {(r[1], r[2]): r for r in rows}
    assert ("suffix", "Scotland") in terms and terms[("suffix", "Scotland")][3] == "United Kingdom"
    assert terms[("suffix", "Scotland")][4] == 6
    assert all(r[2] != "zork" for r in rows)


def test_suggestions_complete_what_is_typed(spark):
    # made-up profiles: spellings of matched places, one too rare, and one that no rule matches
    used = {"Paris, France": 5, "paris, france ": 2, "Parma, Italy": 7, "Peru": 7, "Poland": 3, "Pluto": 9, "Ünited Kingdom, London": 4, "": 6}
    df = spark.createDataFrame([(t,) for t, n in used.items() for _ in range(n)] + [(None,)] * 5, "location string")
    groups = [("paris, france", "Paris, France", 7), ("parma, italy", "Parma, Italy", 7), ("peru", "Peru", 7), ("ünited kingdom, london", "Ünited Kingdom, London", 4)]
    want = set()
    for prefix in {key[: n + 1] for key, _, _ in groups for n in range(len(key))}:
        found = sorted((-n, key, text) for key, text, n in groups if key.startswith(prefix))
        want |= {(prefix, rank, text, -n) for rank, (n, _, text) in enumerate(found[:2], 1)}
    assert {tuple(r) for r in S.location_suggestions(df, k=2).collect()} == want


def test_shares_add_up(spark):
    df = spark.createDataFrame([("Peru",), ("in Peru",), ("Pluto",), ("",), (None,)], "location string")
    assert {(r.location, r.profiles, round(r.share, 6)) for r in country_share(df).collect()} == {("Peru", 2, 0.666667), ("Pluto", 1, 0.333333)}
    assert country_share(df.limit(0)).collect() == []
