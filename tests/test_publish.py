"""Published extract, estimates with unknown countries, and the signup forecast, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from geocount.operators.forecast import signup_forecast
from geocount.operators.publish import anonymous_extract, country_estimates

from conftest import rows_of
from test_changes import MEMBER_SCHEMA
from test_population import at, person


@pytest.fixture(scope="module")
def profiles():
    """Made-up profiles: id, site, account, country, year."""
    rnd = random.Random(3)
    return [
        (i, rnd.choice([1, 1, 1, 2, 3]), rnd.choice([None, *range(60)]), rnd.choice(["Spain"] * 4 + ["Peru", "Fiji", None, None]), rnd.choice([2020, 2021, 2022]))
        for i in range(150)
    ] + [(900, 7, 1, None, 2020), (901, 8, 2, None, 2019), (902, 3, 3, "Chad", 2018)]


@pytest.fixture(scope="module")
def directory(spark, profiles):
    return spark.createDataFrame([p[:4] for p in profiles], "id long, site_id int, account_id long, country string")


@pytest.fixture(scope="module")
def members(spark, profiles):
    rows = [person(i, None, at(year, 5), at(2026, 1)) for i, _, _, _, year in profiles]
    later = [person(i, None, at(2025, 5), at(2026, 1)) for i, *_ in profiles[:20]]  # exported again with a later date
    return spark.createDataFrame(rows + rows[:30] + later, MEMBER_SCHEMA)


def test_extract_matches_brute_force(directory, members, profiles):
    left, want = profiles, []
    for level, show in {
        "all": lambda p: (p[3], p[1], p[4]), "country_year": lambda p: (p[3], None, p[4]),
        "country": lambda p: (p[3], None, None), "none": lambda p: (None, None, None),
    }.items():
        groups = defaultdict(list)
        for p in left:
            groups[show(p)].append(p)
        large = {key for key, group in groups.items() if len({p[2] for p in group} - {None}) > 3}
        want += [(level, *key, len(groups[key])) for key in large]
        left = [p for p in left if show(p) not in large]
    assert {row[0] for row in want} >= {"all", "country_year", "country"}
    assert rows_of(anonymous_extract(directory, members).collect()) == rows_of(want)


def test_first_round_sums_accounts_before_the_shuffle(directory, members):
    plan = anonymous_extract(directory, members)._jdf.queryExecution().executedPlan().toString()
    assert "count(distinct account_id" in plan
    assert not re.search(r"keys=\[country#\w+, site_id#\w+, joined#\w+, account_id#\w+\]", plan)


def test_too_few_accounts_are_never_published(directory, members):
    assert anonymous_extract(directory, members, 1000).collect() == []
    assert anonymous_extract(directory.limit(0), members).collect() == []


def test_estimates_share_out_every_profile(directory, members, profiles):
    known = [p for p in profiles if p[3]]
    want = Counter()
    for p in profiles:
        if p[3]:
            want[p[3]] += 1
            continue
        alike = [q for q in known if (q[1], q[4]) == (p[1], p[4])] or [q for q in known if q[1] == p[1]] or known
        for q in alike:
            want[q[3]] += 1 / len(alike)
    rows = country_estimates(directory, members).collect()
    assert {r.country: r.estimated for r in rows} == pytest.approx(dict(want))
    assert {r.country: r.known for r in rows} == Counter(p[3] for p in known)
    assert sum(r.estimated for r in rows) == pytest.approx(len(profiles))
    assert country_estimates(directory.where("country is null"), members).collect() == []


def _signups(spark, per_month):
    """One made-up member per signup; the month after the last is not over yet."""
    rows, day = [], at(2026, 7)
    for (country, year, month), n in per_month.items():
        rows += [person(len(rows) + k, country, at(year, month), day) for k in range(n)]
    rows.append(person(10_000, "Earth", day, day))
    return spark.createDataFrame(rows, MEMBER_SCHEMA)


def test_forecast_follows_seasons_levels_and_trends(spark):
    months = [(2022 + (6 + i) // 12, (6 + i) % 12 + 1, i) for i in range(48)]  # July 2022 to June 2026
    counts = {("Spain", y, m): 9 if m == 8 else 1 for y, m, _ in months}  # every August
    counts |= {("France", y, m): 2 + 2 * (i // 12) for y, m, i in months}  # two a month more each year
    counts |= {("Peru", 2010, 1): 3}  # long ago
    found = {(r.country, r.month): r for r in signup_forecast(_signups(spark, counts)).collect()}
    assert len(found) == 3 * 24
    assert min(found)[1] == dt.date(2025, 7, 1) and max(found)[1] == dt.date(2027, 6, 1)
    assert all((r.actual is None) == (month > dt.date(2026, 6, 1)) and r.forecast >= 0 for (_, month), r in found.items())
    for year in (2025, 2026):
        assert found["Spain", dt.date(year, 8, 1)].forecast == 9 and found["Spain", dt.date(year, 9, 1)].forecast == 1
    assert found["France", dt.date(2027, 1, 1)].forecast == 10
    assert found["Spain", dt.date(2025, 8, 1)].actual == 9 and found["Peru", dt.date(2025, 8, 1)].actual == 0


def test_past_forecasts_ignore_the_months_they_forecast(spark):
    old = {("Spain", 2024, m): m for m in range(1, 13)} | {("Spain", 2025, m): 3 for m in range(1, 7)}
    past = lambda counts: {r.month: r.forecast for r in signup_forecast(_signups(spark, counts)).where("actual is not null").collect()}
    assert past(old) == past(old | {("Spain", 2026, m): 7 * m for m in range(1, 7)})
