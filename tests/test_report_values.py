"""Values of the reports over a small table whose results can be worked out by hand."""

from __future__ import annotations

import pytest

from geocount.operators import reports as R

from conftest import rows_of

# Made-up profiles: id, site, account, location, year of creation.
PROFILES = [
    (1, 1, 10, "Paris, FRANCE", 2020),
    (2, 1, 10, "france", 2021),
    (3, 1, 11, "france", 2021),
    (4, 2, 11, "Spain", 2021),
    (4, 2, 11, "Spain", 2021),
    (5, 2, 12, "Earth", 2020),
    (6, 2, None, None, 2020),
    (7, 1, 12, "", 2020),
    (8, 2, 13, ",,", 2020),
    (9, 2, 13, " ", 2020),
    (10, 1, 14, "Zagreb, Croatia", 2020),
]


@pytest.fixture(scope="module")
def people(spark):
    table = spark.createDataFrame(PROFILES, "id long, site_id int, account_id long, location string, year int")
    return table.selectExpr("*", "make_timestamp(year, 6, 1, 0, 0, 0) as creation_date")


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame([(1, "one", "en"), (2, "two", "es")], "site_id int, site_name string, language string")


def check(found, expected):
    assert rows_of(found.collect()) == rows_of(expected)


def test_tiers_and_rules(people):
    tiers = {r.tier: (r.profiles, r.distinct_locations) for r in R.tier_win_counts(people).collect()}
    assert {t: n for t, n in tiers.items() if n != (0, 0)} == {"M2": (5, 3), "none": (4, 4)} and len(tiers) == 12
    hits = R.rule_hit_counts(people)
    assert hits.count() == 449
    check(hits.where("profiles > 0").select("term", "profiles", "distinct_locations"), [("France", 3, 2), ("Spain", 2, 1)])


def test_unmatched(people):
    check(R.unmatched_location_ranking(people, 3), [(1, " ", 1), (2, ",,", 1), (3, "Earth", 1)])
    check(R.unmatched_suffix_tokens(people), [(1, "Croatia", 1, 1)])


def test_sites(people, sites):
    check(R.country_report_by_site(people, sites, threshold=1), [(1, "one", "France", 3), (2, "two", "Spain", 2)])
    check(R.top_countries_per_site(people, 2), [(1, 1, "France", 3), (1, 2, "Zagreb, Croatia", 1), (2, 1, "Spain", 2), (2, 2, " ", 1)])
    check(R.country_by_site_language(people, sites), [("en", "France", 3, 1), ("es", "Spain", 2, 1)])
    check(R.location_quality_by_site(people), [(1, 5, 0, 1, 0, 0, 3, 1), (2, 6, 1, 0, 1, 1, 2, 1)])
    moved = people.selectExpr("1 as site_id", "location")
    check(R.site_internationality(moved), [(1, 5, 2, "France", 0.6, 0.36 + 0.16)])


def test_shares_and_rollup(people):
    shares = {r.location: (r.profiles, round(r.share, 6)) for r in R.country_share(people).collect()}
    assert shares["France"] == (3, 0.333333) and shares["Earth"] == (1, 0.111111) and len(shares) == 6
    rolled = R.country_site_rollup(people).where("location is null or location in ('France', 'Spain')")
    check(rolled, [("all", None, None, 9), ("location", None, "France", 3), ("location", None, "Spain", 2),
                   ("site_location", 1, "France", 3), ("site_location", 2, "Spain", 2)])


def test_years(people):
    matched = R.signups_by_country_year(people).where("location in ('France', 'Spain')")
    check(matched, [(2020, "France", 1, 1), (2021, "France", 2, 3), (2021, "Spain", 1, 1)])
    check(R.country_rank_by_year(people), [(2020, "France", 1, 1, None), (2021, "France", 2, 1, 1), (2021, "Spain", 1, 2, None)])


def test_accounts(people):
    matched = R.distinct_accounts_per_country(people).where("location in ('France', 'Spain')")
    check(matched, [("France", 2, 3), ("Spain", 1, 1)])
    check(R.account_home_country(people), [(10, "France", 2, 1), (11, "France", 2, 2)])
    assert [tuple(r) for r in R.account_country_conflicts(people).collect()] == [(11, ["France", "Spain"], 2)]


def test_spellings(people):
    check(R.spellings_per_country(people), [("France", 2, 3, "france"), ("Spain", 1, 2, "Spain")])
