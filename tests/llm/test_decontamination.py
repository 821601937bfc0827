"""Benchmark passages in documents against plain Python."""

import hashlib
import random
import re

import pytest

from portpulse.llm import decontamination, jobs

LONG = " ".join(f"w{i % 97}" for i in range(60_000))


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_marks(text, items):
    """(words, words inside a window, ids of the items found)"""
    words, hit, ids = words_of(text), set(), set()
    for item, passage in items:
        w = words_of(passage)
        n = min(10, len(w))
        known = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in known:
                hit.update(range(i, i + n))
                ids.add(item)
    return len(words), len(hit), sorted(map(str, ids - {None}))


@pytest.fixture()
def tables(spark, tmp_dir):
    rng = random.Random(1)
    vocabulary = ["The", "of", "été", "漢字", "x1", "Zürich", "to", "be"] + [f"word{i}" for i in range(40)]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "—", "' "]) for _ in range(n))

    items = [(i, text(rng.choice([9, 10, 11, 30, 60]))) for i in range(2, 30)]
    items += [(30, None), (31, ""), (32, "?!"), (33, "Solo"), (34, "two words"), (None, "no id at all here"),
              (100, items[0][1]), (2, items[0][1]), (35, items[3][1][:80] + " " + text(20)), (36, "w5 w6 w7 w8"),
              (37, "to be to be to be to be to be to be to be")]
    docs = [None, "", "...", "solo", "SOLO solo; two, words. two", "No id? At all: here!", LONG, "to be " * 30]
    for _ in range(80):
        passage = words_of(rng.choice(items[:28])[1])
        cut = rng.randrange(len(passage))
        docs.append(text(rng.choice([0, 3, 50])) + " " + " ".join(passage[cut:] if rng.random() < .5 else passage[:cut])
                    + " " + text(rng.choice([0, 5])))
    docs += docs[-3:]
    spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(5).write.parquet(
        f"{tmp_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").repartition(3).write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir, docs, items


@pytest.mark.parametrize("at_once", [1 << 20, 150])
def test_contamination_equals_plain_python(spark, tables, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "MAX_WINDOWS", at_once)
    folder, docs, items = tables
    want = []
    for i, text in enumerate(docs):
        n, hit, ids = plain_marks(text, items)
        want.append((i, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0))
    assert sum(w[5] for w in want) > 25
    assert sorted(map(tuple, jobs.benchmark_contamination(spark, folder).collect())) == want


def test_hits_are_word_ranges_and_columns_stay(spark):
    docs = spark.createDataFrame([("a b c d", 1), ("b c. B c x y c", 2), (None, 3)], "text string, items int")
    items = spark.createDataFrame([("q", "b c"), ("r", "c")], "item_id string, text string")
    got = decontamination.marked(docs, items)
    assert got.columns == ["text", "items", "words", "hits", "_items"]
    assert [[tuple(h) for h in r.hits] for r in got.orderBy("items").collect()] == [[(1, 3)], [(0, 4), (6, 7)], []]
    assert [r._items for r in got.orderBy("items").collect()] == [["q", "r"], ["q", "r"], []]


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a b c d",)], "text string")
    items = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.marked(docs, items.limit(0)).collect()] == [("a b c d", 4, [], [])]
    assert decontamination.marked(docs.limit(0), items).count() == 0
