"""Rule matching stays compiled code in every report that filters or repeats its result."""

from __future__ import annotations

import random

import pytest

from geocount.operators.resolve import CONTAINS, SUFFIX, Rule, RuleSet
from geocount.plans import labels


@pytest.fixture
def compiled_only(spark):
    """Spark fails, rather than interpret a plan, when its generated code does not compile."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    yield
    spark.conf.unset("spark.sql.codegen.fallback")


def test_overlapping_terms_match_by_precedence(spark):
    rnd = random.Random(3)
    terms = list({"".join(rnd.choices("aAb.(é|\\' ", k=rnd.randint(1, 4))) for _ in range(150)})
    made = [Rule(i, "t", SUFFIX if i % 5 == 0 else CONTAINS, term, f"label {i}") for i, term in enumerate(terms) if i % 5 or term == term.strip(" ")]
    texts = ["".join(rnd.choices("aAbB.(é|\\' ,", k=rnd.randint(0, 12))) for _ in range(2000)]

    def winner(text):
        token = text.rstrip(",").rpartition(",")[2].strip(" ") if "," in text else None
        hits = [r.priority for r in made if (r.term == token if r.kind == SUFFIX else r.term.lower() in text.lower())]
        return min(hits, default=None)

    found = RuleSet(made).annotate(spark.createDataFrame([(t,) for t in texts], "location string")).select("location", "rule.priority").collect()
    assert {r.location: r.priority for r in found} == {t: winner(t) for t in texts}
