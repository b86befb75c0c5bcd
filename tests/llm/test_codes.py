from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from geocount.llm import codes, queries


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))


def brute_force(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[k * size : (k + 1) * size] for k in range(parts)] for _, v, _ in kept]
    books = [[list(c[k]) for c in cut[:entries]] for k in range(parts)]
    for _ in range(rounds):
        for k, book in enumerate(books):
            assigned = [nearest(c[k], book)[1] for c in cut]
            for e in range(len(book)):
                own = [c[k] for c, a in zip(cut, assigned, strict=True) if a == e]
                if own:
                    book[e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    out, by_label = [], {}
    for (i, _, label), c in zip(kept, cut, strict=True):
        found = [nearest(c[k], books[k]) for k in range(parts)]
        error = sum(d for d, _ in found)
        by_label[label] = by_label.get(label, 0) + error
        out.append((i, "".join(f"{e:02x}" for _, e in found), error, label))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in out)


def vectors(n, seed=0, width=16):
    """Clustered vectors with copies, ties and odd rows (made up for tests)."""
    rnd = random.Random(seed)
    centers = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [float(np.float32(x + rnd.gauss(0, 0.2))) for x in rnd.choice(centers)] if i % 4 else [0.25] * width, rnd.choice([1, 2, None])) for i in range(n)]
    return rows + [(n, None, 1), (n + 1, [None] * width, 1), (n + 2, [math.nan] * width, 2), (n + 3, [math.inf] * width, 2)]


SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("n", [300, 5])
def test_matches_brute_force(spark, tmp_path, n):
    rows = vectors(n)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = queries.vector_codes(spark, str(tmp_path)).select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_search_finds_the_first_of_the_nearest_entries():
    rnd = np.random.default_rng(0)
    for _ in range(200):
        book, parts = rnd.integers(-4, 4, (rnd.integers(1, 17), 2)), rnd.integers(-6, 6, (50, 2))
        best, distance = codes.nearest_entries(parts, book)
        assert [(d, b) for b, d in zip(best, distance, strict=True)] == [nearest(p, book) for p in parts]


def test_odd_rows_and_columns(spark):
    rows = [(1, [1, 2, 3], 5), (1, [1, 2, 3], 5), (None, [], 6), (2, None, 7), (3, [9], None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, code int")
    got = codes.encode(table, codes.fit(table)).collect()
    assert sorted((r.rest.code or 0, len(r.code), r.error) for r in got) == [(0, 8, 0), (5, 8, 0), (5, 8, 0), (6, 8, 0)]
    assert codes.encode(table.limit(0), codes.fit(table.limit(0))).count() == 0
    huge = spark.sql("select 1L vec_id, array(1e300D, -1e300D) v").select("vec_id", codes.whole_numbers("v", 4096).alias("vector"))
    assert huge.first().vector == [codes.LIMIT, -codes.LIMIT]
