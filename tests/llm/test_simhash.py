"""SimHash fingerprints and groups against plain Python over small texts."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from portpulse.llm import simhash
from portpulse.llm.text_blocks import TextBlock, xxh64


def plain_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def texts(n, seed=5):
    rng = random.Random(seed)
    words = ["Alpha", "beta", "Été", "ß", "x" * 40, "d e", "ÉA", "漢字", "q", "long" * 30]
    return [rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\n ", "  "]).join(
        rng.choice(words) for _ in range(rng.choice([0, 1, 2, 3, 5, 40, 700]))) for _ in range(n)]


def test_hash_of_ranges_equals_library():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 9000, dtype=np.uint8)
    starts = rng.integers(0, 3000, 400)
    lengths = np.concatenate([np.arange(398), [2048, 5000]])
    got = xxh64(data, starts, lengths, 42)
    assert got.tolist() == [xxhash.xxh64_intdigest(data[s:s + n].tobytes(), 42)
                            for s, n in zip(starts, lengths)]


def test_fingerprints_equal_plain_python():
    rows = [*texts(60), None, "", " \n", "One", "one TWO", "a b c", "word " * 900]
    got = simhash.block_fingerprints(TextBlock(pa.array(rows)), 3)
    assert got.tolist() == [plain_fingerprint(t) for t in rows]


def plain_components(prints):
    ids = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and ids[j] < ids[i]:
                    ids[i], changed = ids[j], True
    return ids


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    prints = [0, 0, (1 << 64) - 1]
    for _ in range(12):  # chains of fingerprints, each two bits from the one before
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            prints.append(x)
            x ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    base = rng.getrandbits(64) & ~0xFFFF  # one long posting list
    prints += [base | low for low in rng.sample(range(65536), 150)]
    rows = list(enumerate(prints))
    df = spark.createDataFrame([(i, x - (1 << 64) if x >> 63 else x) for i, x in rows],
                               "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df).collect()}
    assert got == plain_components(rows)


def test_one_row_of_each_group_stays(spark):
    near = "one two three four five six seven eight nine ten " * 30
    rows = [(3, near, "x"), (2, near.upper(), "x"), (2, near.upper(), "x"), (None, near, "y"),
            (9, "a different text altogether", None), (None, None, "z"), (None, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string")
    got = simhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in got.collect()) == [
        (-1, ""), (2, near.upper()), (9, "a different text altogether")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
