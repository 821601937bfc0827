"""Boilerplate removal against plain Python."""

from collections import defaultdict

from portpulse.llm import line_spread


def test_lines_on_many_sites_go(spark):
    common, near, local = "accept all cookies now", "  exactly on ten sites ", "only here but often repeated"
    short, unspaced = "Yes.", "版权所有，保留一切权利。"
    rows = []
    for i in range(60):
        lines = [f"text number {i} of its own", short, unspaced, local if i % 12 == 1 else "", common]
        if i % 12 < 10:
            lines.append(near)
        rows.append((i, "\n".join(lines), f"site{i % 12}" if i % 12 else None, i))
    rows += [(0, None, None, 0), (3, "", "x", 0), (4, common + "\n" + common, "x", 1), (4, common + "\n" + common, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pos int")

    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(site)
    gone = {x for x, s in sites.items() if len(s) >= 10 and x}
    assert gone == {common, near.strip(), short, unspaced}
    want = [(i, None if t is None else "\n".join(x for x in t.split("\n") if x.strip() not in gone), s, p)
            for i, t, s, p in rows]
    got = line_spread.without_spread_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert line_spread.without_spread_lines(docs.limit(0), removed="n").count() == 0
