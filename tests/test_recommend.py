from __future__ import annotations

import math
import random

from geocount.operators.recommend import site_recommendations


def test_matches_brute_force(spark):
    rnd = random.Random(5)
    # made-up accounts; site 7 is closed, nobody uses site 9
    rows = [(rnd.choice([None, *range(60)]), rnd.choice([1, 1, 1, 2, 3, 4, 5, 6, 7])) for _ in range(220)]
    sites = [(s, "closed" if s == 7 else None) for s in range(1, 10)]
    used = {}
    for account, site in rows:
        if account is not None:
            used.setdefault(account, set()).add(site)
    by_site = {s: {a for a, own in used.items() if s in own} for s, _ in sites}
    want = {}
    for account, own in used.items():
        found = []
        for c, closed in sites:
            if closed or c in own or not by_site[c]:
                continue
            score = sum(len(by_site[c] & by_site[t]) / math.sqrt(len(by_site[c]) * len(by_site[t])) for t in own)
            if score > 0:
                found.append((-round(score, 9), c))
        want |= {(account, rank): (c, -score) for rank, (score, c) in enumerate(sorted(found)[:3], 1)}
    got = site_recommendations(spark.createDataFrame(rows, "account_id long, site_id int"), spark.createDataFrame(sites, "site_id int, closed_at string"))
    assert {(r.account_id, r["rank"]): (r.site_id, round(r.score, 9)) for r in got.collect()} == want
    assert got.limit(0).count() == 0
