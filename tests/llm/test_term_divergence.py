"""Source divergence against plain Python over small documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from portpulse.llm import term_divergence
from tests.helpers import rows

SHAPE = "doc_id long, text string, lang string, source string, value int, rank int"


def plain_divergence(docs, least=3, top=200):
    seen, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        seen[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in seen[lang].items() if n >= least)
        sources = sorted(s for x, s in groups if x == lang)

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))

        def f(a, b):
            return (a - b) ** 2 // b

        for s in sources:
            pairs = {o: sum(f(p[s][t], p[o][t]) for t in kept) for o in sources if o != s}
            terms = {t: f(p[s][t], whole[t]) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]}
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(values, key=lambda i: (-values[i], i.encode()))[:last]
                out += [(lang, s, part, i, values[i], r) for r, i in enumerate(order, 1)]
    return sorted(out, key=repr)


def documents(n, seed=2):
    rng = random.Random(seed)
    words = ["the", "The", "of", "été", "漢字", "a1b", "x", "Zürich"] + [f"w{chr(97 + i)}{chr(97 + j)}"
                                                                     for i in range(8) for j in range(9)]
    weights = [60, 20, 40, 10, 5, 5, 5, 5] + [1 + i % 4 for i in range(72)]
    docs = [(" ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 40]))), rng.choice(["en", "de"]),
             rng.choice(["s1", "s2", "s3", "S4", "é5"])) for _ in range(n)]
    return docs + [(None, "en", "s1"), ("", None, "only"), ("the of the", None, None), ("x y z", "en", None),
                   ("lonely words", "fr", "s1"), ("word " * 20000, "de", "long"), *[("rare copy", "en", "s2")] * 4]


def table(spark, docs):
    return spark.createDataFrame([(i, *d, 0, 0) for i, d in enumerate(docs)], SHAPE).repartition(7)


def test_divergence_equals_plain_python(spark):
    docs = documents(400)
    assert rows(term_divergence.divergence(table(spark, docs))) == plain_divergence(docs)
    assert rows(term_divergence.divergence(table(spark, docs), 1, 5)) == plain_divergence(docs, 1, 5)


def test_no_documents_and_no_terms(spark):
    assert term_divergence.divergence(table(spark, documents(0)).limit(0)).count() == 0
    docs = [("once", "en", "a"), (None, "en", "b")]
    assert rows(term_divergence.divergence(table(spark, docs))) == plain_divergence(docs) == [
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_tree_counts_each_pair_of_elements(monkeypatch):
    monkeypatch.setattr(term_divergence, "SLICE", 7)
    rng = random.Random(4)
    table = Counter(tuple(sorted(rng.sample(range(9), rng.randint(1, 6)))) for _ in range(300))
    ordered = sorted(table)
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in ordered])])
    flat = np.array([x for r in ordered for x in r])
    tree = term_divergence.Tree(offsets, flat, np.array([table[r] for r in ordered]))
    got, combinations = Counter(), 0
    for a, b, times in tree.pairs():
        combinations += len(a)
        for x, y, n in zip(flat[a].tolist(), flat[b].tolist(), times.tolist()):
            got[x, y] += n
    want = Counter()
    for r, n in table.items():
        want.update({(x, y): n for i, y in enumerate(r) for x in r[:i]})
    assert got == want and combinations < sum(len(r) * (len(r) - 1) // 2 for r in ordered)
