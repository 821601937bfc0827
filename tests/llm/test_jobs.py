"""The ready-made corpus jobs on odd and on empty tables."""

from __future__ import annotations

import pytest

from portpulse.llm import jobs

PROSE = "the committee met in the old town hall and talked about the new bridge for several hours before it rained "
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_words int, code string",
    "embeddings": "vec_id long, embedding array<float>, label int, n_links int",
    "benchmark": "item_id long, text string, words int",
    "labels": "doc_id long, quality int, toxic int",
}
#: Columns of each job in order, with the types that readers rely on.
COLUMNS = {
    jobs.near_duplicate_vectors: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                              "base_sha256 string, spans string",
    jobs.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                           "n_repeat_words bigint, base_failed boolean, kept boolean",
    jobs.spread_line_removal: "doc_id bigint, n_removed bigint, text string",
    jobs.secret_spans: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    jobs.piece_ids: "doc_id bigint",
    jobs.licence_notices: "doc_id bigint, licences array<string>, sentences array<string>",
    jobs.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.near_duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.benchmark_contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
                                  "contaminated boolean",
    jobs.source_term_divergence: "lang string, source string, part string, item string, value bigint, rank int",
    jobs.compressed_vectors: "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string",
}


def rows_of_tables():
    docs = [(i, f"{PROSE * (1 + i % 4)}{i}", "en", f"s{i % 3}", i, None) for i in range(60)]
    docs += [docs[0], docs[0], (70, None, None, None, None, None), (71, "", "en", "s1", 0, ""),
             (72, PROSE * 12_000, "en", "s1", 0, "long"), (73, "\n \t\n", None, "s1", 0, "blank"),
             (74, "x" * 300_000, "zz", None, 0, "one word"), (75, "Licensed under the MIT License.\nmail a@b.org", "en", "s2", 0, "")]
    vectors = [(i, [float((i * k) % 7 - 3) for k in range(1, 17)], i % 3, 0) for i in range(40)]
    vectors += [vectors[1], (50, None, None, 0), (51, [0.0] * 16, None, 0), (52, [None] * 16, 1, 0), (53, [float("nan")] * 16, 1, 0)]
    return {"documents": docs, "embeddings": vectors, "benchmark": [(1, PROSE, 0), (1, PROSE, 0), (None, None, 0), (2, "", 0)],
            "labels": [(i, i % 2, 0) for i in range(60)]}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    found = {}
    for kind, rows in (("odd", rows_of_tables()), ("empty", dict.fromkeys(TABLES, []))):
        found[kind] = str(tmp_path_factory.mktemp(kind))
        for table, cells in rows.items():
            spark.createDataFrame(cells, TABLES[table]).repartition(3).write.parquet(f"{found[kind]}/{table}.parquet")
    return found


@pytest.mark.parametrize("job", COLUMNS, ids=lambda f: f.__name__)
@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_job_has_its_columns_and_rows(spark, folders, job, kind):
    out = job(spark, folders[kind])
    types = [f"{f.name} {f.dataType.simpleString()}" for f in out.schema]
    want = COLUMNS[job].split(", ")
    assert types[:len(want)] == want and len({c.lower() for c in out.columns}) == len(out.columns)
    got = out.collect()
    if kind == "empty":
        assert got == []
    elif "doc_id" in out.columns:
        assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows_of_tables()["documents"])
    elif "vec_id" in out.columns:
        known = [r[0] for r in rows_of_tables()["embeddings"]]
        usable = [i for i in known if i not in (50, 52, 53)]
        assert sorted(r.vec_id for r in got) == sorted(known if "kept" in out.columns else usable)
    else:
        assert {r.part for r in got} == {"pair", "term"}
