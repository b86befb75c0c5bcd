from __future__ import annotations

import random

from geocount.llm.leaks import best_match, find_leaks


def distance_to_part(item, text):
    """Edit distance to the best part of a text, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_distance_matches_plain_table():
    rnd = random.Random(0)
    for _ in range(500):
        item, text = rnd.choices(range(4), k=rnd.randint(1, 80)), rnd.choices(range(4), k=rnd.randint(0, 90))
        want = distance_to_part(item, text)
        got = best_match(item, text, len(item))
        assert (got[0] if got else len(item)) == want


def test_finds_edited_items_only(spark):
    rnd = random.Random(1)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [rnd.choices(vocabulary, k=n) for n in (8, 15, 30, 59)] + [["too", "short"]]
    rows, want = [], set()
    for i in range(200):
        item = rnd.randrange(4)
        part, edits = list(items[item]), rnd.randint(0, 8) if i % 2 else 0
        for _ in range(edits):
            at = rnd.randrange(len(part))
            part[at : at + rnd.randint(0, 1)] = rnd.choice([[], ["new"], ["x", "y"]])
        text = rnd.choices(vocabulary, k=rnd.randint(0, 60)) + (part if i % 4 else []) + rnd.choices(vocabulary, k=rnd.randint(0, 60))
        rows.append((i, " ".join(text).title().replace(" ", rnd.choice([" ", ", ", "\n"]))))
        for k in range(4):
            distance = distance_to_part(items[k], text)
            if distance <= int(0.1 * len(items[k])):
                want.add((i, k, distance))
    rows += [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(None, "a " * 20), (7, None)], "item_id long, text string")
    for block in (20_000, 2):
        got = {(r.doc_id, r.item_id, r.distance) for r in find_leaks(docs, tests, block_items=block).collect()}
        assert got == want and {d for *_, d in want} > {0, 1}
    assert find_leaks(docs.limit(0), tests).count() == find_leaks(docs, tests.limit(0)).count() == 0


def test_finds_short_items_and_scripts_without_spaces(spark):
    # made-up items and texts
    items = [(1, "Who wrote Faust?"), (2, "水在标准大气压下的沸点是多少摄氏度"), (3, "ประเทศไทย"), (4, "?!")]
    texts = [(1, "He asked: who wrote Faust, and when"), (2, "who wrote a Faust"), (3, "问题：水在标准大气压下的沸点是多少摄氏度？答案"), (4, "水的沸点"), (5, "ในประเทศไทยมี"), (6, "?!")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.distance) for r in found.collect()} == {(1, 1, 0), (3, 2, 0), (5, 3, 0)}
