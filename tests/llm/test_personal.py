from __future__ import annotations

import hashlib
import random
import re

import pytest

from geocount.llm import personal, queries

# all addresses, numbers and accounts here are made up for the tests
TEXTS = [
    None,
    "",
    "no data",
    "write to a.b+c@x.example.org, or d@e.f_g@h.i; not to @x.y nor z@local",
    "a@b.c@d.e @b.c@d.e",
    "hosts 10.0.0.1, 256.1.1.1, 1.2.3.4.5.6.7.8 and 0010.1.1.1 1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 5500000000000004  4",
    "call +1 (017) 555-7713. or +49 30 1234567 - +12 +1 2 3 +1234567890123456",
    "é 😀 +1 (017) 555-7713 x@y.z",
    "9" * 20_000 + "a" * 20_000 + "@" + "1." * 20_000,
]


def plain(text):
    """The base kinds, each with its own pattern and check."""
    text = text or ""

    def card(s):
        d = [int(c) for c in re.sub(r"\D", "", s)]
        total = sum(x if i % 2 == 0 else (2 * x if x < 5 else 2 * x - 9) for i, x in enumerate(reversed(d)))
        return 13 <= len(d) <= 19 and total % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", card),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
    ]
    return [(k, *m.span()) for k, pattern, holds in kinds for m in re.finditer(pattern, text) if holds(m[0])]


def clear(found):
    names = [kind.name for kind in personal.KINDS[: personal.CLEAR]]
    return [f[:3] for f in found if f[0] in names]


def test_clear_kinds_match_plain_patterns():
    for text in TEXTS[:-1]:
        assert clear(personal.find_in(text or "")) == plain(text)
    rnd = random.Random(1)
    for _ in range(20_000):
        text = "".join(rnd.choices("aZ1290.@ +-()_é%", weights=[2, 1, 3, 3, 3, 3, 4, 3, 2, 2, 2, 1, 1, 1, 1, 1], k=rnd.randint(1, 60)))
        assert clear(personal.find_in(text)) == plain(text), text


def test_very_long_runs():
    assert personal.find_in(TEXTS[-1] * 20) is not None
    assert personal.find_in("1 " * 500_000 + "+1" + " " * 500_000) == []


@pytest.mark.parametrize(("text", "want"), [
    ("IBAN DE89 3704 0044 0532 0130 00 AND MORE", [("iban", 5, 32)]),
    ("GB82WEST12345698765432", [("iban", 0, 22)]),
    ("DE88 3704 0044 0532 0130 00", []),
    ("phone 555-123-4567", [("local_phone", 6, 18)]),
    ("order 555-123-4567", []),
    ("my social security number is 078-05-1120", [("social_security", 29, 40)]),
    ("part 078-05-1120", []),
    ("phone +1 (017) 555-7713", [("phone", 6, 23)]),
])
def test_checks_and_context_decide_doubtful_kinds(text, want):
    assert [f[:3] for f in personal.find_in(text)] == want


def test_context_raises_the_score():
    (near,), (alone,) = personal.find_in("card 4111111111111111"), personal.find_in("4111111111111111")
    assert near[3] > alone[3]


def test_query_lists_and_digests(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS[:-1]):
        want = plain(text)
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == [sum(k == kind for k, *_ in want) for kind in ("email", "ip", "card", "phone")]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(got[i].spans.split(",")) | {""}


def test_odd_rows_and_columns(spark):
    docs = spark.createDataFrame([(None, "a@b.c", 1), (None, "a@b.c", 1), (2, None, 2)], "doc_id long, text string, spans int")
    got = personal.find_personal_data(docs)
    assert sorted((r.rest.spans, len(r.spans)) for r in got.collect()) == [(1, 1), (1, 1), (2, 0)]
    assert personal.find_personal_data(docs.limit(0)).count() == 0
