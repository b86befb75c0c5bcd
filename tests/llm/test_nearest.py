from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geocount.llm.nearest import largest_products, whole_numbers


def vectors(seed=0, n=400, width=8):
    """Clustered vectors of varied length with copies and odd rows (made up for tests)."""
    rnd = random.Random(seed)
    centers = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        size = rnd.choice([0.5, 1, 1, 3])
        v = [size * (x + rnd.gauss(0, 0.3)) for x in rnd.choice(centers)] if i % 4 else [1.0] * width
        rows.append((i, v))
    return rows + [(n, None), (n + 1, []), (n + 2, [None] * width), (n + 3, [math.nan] * width), (n + 4, [math.inf] * width),
                   (n + 20, [0.0] * width), (None, [1.0] * width), (n + 40, [1.0, 2.0]), (n + 41, [2.0, 2.0]), (3, rows[3][1])]


@pytest.mark.parametrize(("k", "block"), [(20, 8192), (3, 7), (1000, 50)])
def test_matches_brute_force(spark, k, block):
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    numbers = table.select("vec_id", whole_numbers("embedding", 64).alias("vector"))
    usable = {r.vec_id: r.vector for r in numbers.collect() if r.vector and r.vec_id is not None}
    assert len(usable) == 403
    got = largest_products(numbers, numbers.where(F.col("vec_id") % 20 == 0), k, block).collect()
    want = []
    for q, a in usable.items():
        if q % 20 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b, strict=True)), v) for v, b in usable.items() if v != q and len(a) == len(b)]
            want += [(q, i + 1, v, -s) for i, (s, v) in enumerate(sorted(scores)[:k])]
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty(spark):
    numbers = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert largest_products(numbers, numbers).collect() == []


def test_whole_numbers_round_down(spark):
    row = spark.sql("select array(float(-0.01), float(0.5), float(0.1)) v").select(whole_numbers("v", 64)).first()
    assert row[0] == [-1, 32, 6]
