"""Small made-up corpora and brute-force answers for the tests of corpus operators."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def corpus(seed: int = 0, n: int = 120) -> list[tuple]:
    """Documents with shared passages, exact and near copies, and odd rows (made up for tests)."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdefgé", k=rnd.randint(1, 12))) for _ in range(300)]
    prose = lambda k: rnd.choices(vocabulary, k=k)
    passages = [prose(30) for _ in range(3)]
    texts: list[str | None] = []
    for i in range(n):
        kind = i % 6
        if kind == 1 and texts:
            texts.append(rnd.choice([t for t in texts if t]))
        elif kind == 2:
            near = words(rnd.choice([t for t in texts if t]))
            near[rnd.randrange(len(near))] = rnd.choice(vocabulary)
            texts.append(" ".join(near))
        elif kind == 3:
            texts.append("\n".join([" ".join(prose(rnd.randint(0, 40))), " ".join(rnd.choice(passages)), " ".join(prose(10))]))
        else:
            texts.append("  ".join(prose(rnd.randint(1, 150))))
    texts += [None, "", " \t\n", "one", "one two", "   ", " ".join(["again"] * 90), " ".join(prose(6000)), "x" * 5000]
    rows = [(i * 3, t, rnd.choice(["aa", "bb", None]), rnd.choice(["s1", "s2", "s3", None]), len(t or "")) for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    return rows
