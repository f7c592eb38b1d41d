"""End-to-end tests that check each pipeline stage's effect on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tillwright.llm.frames import materialize_and_cleanup
from tillwright.operators.frames import literal_frame


def write_corpus(spark, data_dir, rows, labels=(), benchmark_items=()) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": literal_frame(spark, labels, "doc_id long, quality int"),
        "benchmark": literal_frame(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    item_text = prose("benchmark item", 20)
    clean_rows = [(n, prose(n, 150), "en", f"source {n % 4}") for n in range(260)]
    bad_rows = [
        (300, prose("junk", 80).replace(" ", "### ")),
        (301, clean_rows[1][1]),
        (302, clean_rows[2][1].replace(" ", " edited ", 1)),
        (303, f"{prose('before', 80)} {item_text} {prose('after', 80)}"),
    ]
    labels = [*((row[0], 1) for row in clean_rows), (300, 0)]
    edge_cases = [row for row in EDGE_CASE_ROWS if row[3] != "books"]
    data_dir = write_corpus(
        spark, tmp_path, [*clean_rows, *bad_rows, *edge_cases], labels, [(1, item_text)]
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    id_counts_by_stage = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_and_cleanup(stage(spark, docs, data_dir))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    raw, filtered, deduped, decontaminated, mixed, written = id_counts_by_stage
    assert set(raw - filtered) == {300, 9001, 9002, 9003, 9004, 9005}
    assert filtered - deduped == Counter([301, 302, 9007])
    assert set(deduped - decontaminated) == {303}
    assert set(mixed) < set(decontaminated) and 2 in mixed.values()
    assert all(count <= 3 * decontaminated[doc_id] for doc_id, count in mixed.items())
    assert written == mixed


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
