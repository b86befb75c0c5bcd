"""Country balance, retention, erasure, directory and bio words on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from geocount.operators import directory as D
from geocount.operators import population as P
from geocount.operators.suggest import rule_suggestion_precision

from conftest import rows_of
from test_changes import CHANGE_SCHEMA, MEMBER_SCHEMA


def at(year: int, month: int, day: int = 5) -> dt.datetime:
    return dt.datetime(year, month, day)


def person(i, location, created, seen, bio=None, account=None):
    return (i, 1, account, f"user{i}", location, 1, created, seen, None, bio, 0, 0, 0)


def change(i, member, op, location, when):
    return (i, member, 1, op, location, when, when)


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        person(1, "Spain", at(2025, 1), at(2026, 12), "<b>Tapas</b> and tapas"),
        person(1, "Spain", at(2025, 1), at(2026, 12), "<b>Tapas</b> and tapas"),
        person(2, "France", at(2025, 1), at(2025, 2), "Wine and bread"),
        person(3, "Earth", at(2025, 2), at(2026, 3), "and"),
        person(4, None, at(2025, 3), at(2025, 3)),
    ]
    return spark.createDataFrame(rows, MEMBER_SCHEMA)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        change(1, 1, "update", "France", at(2025, 3, 9)),
        change(2, 1, "update", "Italy", at(2025, 3, 8)),  # passed over: made before the other one
        change(3, 2, "delete", None, at(2025, 4)),
        change(4, 3, "update", "Spain", at(2025, 1)),  # before the profile was created
        change(5, 4, "delete", None, at(2025, 4)),
        change(6, 4, "update", "Spain", at(2025, 5)),
        change(7, 99, "delete", None, at(2025, 5)),
        change(8, None, "delete", None, at(2025, 5)),
    ]
    return spark.createDataFrame(rows + rows[:1], CHANGE_SCHEMA)


def test_balance_follows_every_profile(people, feed):
    found = P.country_population_balance(people, feed)
    day = lambda month: dt.date(2025, month, 1)
    assert rows_of(found.collect()) == rows_of([
        (day(1), "Spain", 1, 0, 0, 0, 1),
        (day(1), "France", 1, 0, 0, 0, 1),
        (day(2), "Spain", 1, 0, 0, 0, 2),
        (day(3), "Spain", 0, 0, 1, 0, 1),
        (day(3), "France", 0, 1, 0, 0, 2),
        (day(4), "France", 0, 0, 0, 1, 1),
        (day(5), "Spain", 0, 1, 0, 0, 2),
    ])


def test_retention_counts_each_profile_once(people):
    found = P.retention_by_country(people)
    assert rows_of(found.collect()) == rows_of([
        ("Spain", 2025, 0, 1, 1, 1.0), ("Spain", 2025, 1, 1, 1, 1.0),
        ("France", 2025, 0, 1, 1, 1.0), ("France", 2025, 1, 1, 0, 0.0),
    ])


def test_erasure_removes_rows_of_deleted_members_only(people, feed):
    erased = P.deleted_members(people, feed)
    report = P.rows_per_member({"members": [(people, "id")], "changes": [(feed, "member_id")]}, erased)
    assert rows_of(report.collect()) == [(2, 1, 1)]
    left = P.without_members(feed, erased, "member_id")
    assert left.count() == feed.count() - 1 and left.where("member_id is null").count() == 1
    assert P.deleted_members(P.without_members(people, erased, "id"), left).count() == 0


def test_bio_words_ignore_markup_and_repeats(people):
    found = D.bio_words_by_country(people)
    assert rows_of(found.collect()) == rows_of([("France", 1, "bread", 1, 0.5), ("France", 2, "wine", 1, 0.5), ("Spain", 1, "tapas", 1, 0.5)])


def test_bio_words_count_members_with_several_bios_once(spark):
    # Made-up profiles: ids that come again with other bios, in another country, without words, or null.
    rows = [
        (1, "Spain", "tapas"), (1, "Spain", "tapas sol"), (1, "France", "tapas"), (2, "Spain", "sol"), (3, "France", "vin"),
        (None, "Spain", "tapas"), (None, "Spain", "tapas"), (4, "Spain", "123"), (4, "Spain", None), (5, "France", ""),
    ]
    profiles = spark.createDataFrame(rows, "id long, location string, about_me string")
    found = D.bio_words_by_country(profiles)
    # Three members in Spain and two in France.
    assert rows_of(found.collect()) == rows_of([
        ("Spain", 1, "sol", 2, 2 - 2 * 3 / 5), ("Spain", 2, "tapas", 2, 2 - 3 * 3 / 5), ("France", 1, "vin", 1, 1 - 2 / 5),
    ])


def test_bio_words_are_listed_and_counted_once(people):
    found = D.bio_words_by_country(people)
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Generate explode(words") == 1


RULES = "priority int, tier string, kind string, term string, label string"


def test_directory_takes_the_first_source_that_answers(spark):
    # Made-up profiles and labels.
    profiles = spark.createDataFrame(
        [(1, 1, 7, "in Oslo"), (2, 1, 7, None), (3, 1, 8, "home"), (4, 1, None, "Osloer"), (5, 1, 8, "nowhere"), (6, 1, 9, "")],
        "id long, site_id int, account_id long, location string",
    )
    rules = spark.createDataFrame([(1, "city", "contains", "oslo", "Norway")], RULES)
    labels = spark.createDataFrame(
        [("home", "Chile"), ("home", "Chile"), ("home", None), ("nowhere", "Peru"), ("nowhere", None), ("in Oslo", "Peru")], "location string, country string"
    )
    found = D.member_country_directory(profiles, rules, labels).select("id", "country", "source")
    assert rows_of(found.collect()) == rows_of([
        (1, "Norway", "rule"), (2, "Norway", "account"), (3, "Chile", "label"), (4, None, "none"), (5, "Chile", "account"), (6, None, "none"),
    ])


def test_directory_computes_profiles_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Made-up profiles: repeated ids, and texts and accounts that are null.
    schema = "id long, site_id int, account_id long, location string"
    profiles = spark.createDataFrame([(1, 1, 7, "in Oslo"), (1, 1, 7, None), (2, 1, None, None), (3, 1, None, "Oslo")], schema).mapInArrow(noted, schema)
    rules = spark.createDataFrame([(1, "city", "contains", "oslo", "Norway")], RULES)
    labels = spark.createDataFrame([], "location string, country string")
    found = D.member_country_directory(profiles, rules, labels)
    assert rows_of(found.collect()) == rows_of([
        (1, 1, 7, "Norway", "rule"), (1, 1, 7, "Norway", "account"), (2, 1, None, None, "none"), (3, 1, None, "Norway", "rule"),
    ])
    assert seen.value == 4


def test_proposed_rules_are_judged_alone(spark):
    # Made-up profiles, labels and proposals; the default rules already know Spain.
    profiles = spark.createDataFrame([("Oslo",), ("Oslo",), ("Oslo, Spain",), (None,)], "location string")
    labels = spark.createDataFrame([("Oslo", "Norway"), ("Oslo", None), ("oslo!", "Norway"), ("Oslo, Spain", "Spain")], "location string, country string")
    rules = spark.createDataFrame([(1, "city", "contains", "oslo", "Norway"), (2, "city", "contains", "os", "Peru"), (3, "city", "suffix", "Rome", "Italy")], RULES)
    found = rule_suggestion_precision(profiles, labels, rules)
    assert rows_of(found.collect()) == rows_of([
        (1, "oslo", "Norway", 2, 3, 1, 2 / 3), (2, "os", "Peru", 2, 3, 3, 0.0), (3, "Rome", "Italy", 0, 0, 0, None),
    ])
