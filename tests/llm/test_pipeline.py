"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

from collections import Counter

import pytest

import corpus_pipeline
from barloom.storage import materialize
from tests.llm.corpora import random_text, table, with_conflicting_columns

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SHARED_PASSAGE = random_text(60, 1000)
GOOD_DOCS = {n: random_text(150, n) for n in range(40)} | {40: random_text(50_000, 40)}
LOW_QUALITY_DOCS = {
    n: random_text(80, n).upper().replace(" ", "$$$ ") for n in range(100, 140)
}
DOCS_WITH_SHARED_PASSAGE = {
    n: f"{random_text(200, n)}\n{SHARED_PASSAGE}" for n in (200, 201)
}


def write_dataset(spark, data_dir, texts) -> str:
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "a", "b"][(doc_id or 0) % 3],
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]
    with_conflicting_columns(table(spark, rows, INPUT_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id not in LOW_QUALITY_DOCS)) for doc_id, _ in texts]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    edge_cases = [
        (300, GOOD_DOCS[1]),
        (2, GOOD_DOCS[2]),
        (301, SHARED_PASSAGE),
        (302, None),
        (303, ""),
    ]
    texts = [
        *(GOOD_DOCS | LOW_QUALITY_DOCS | DOCS_WITH_SHARED_PASSAGE).items(),
        *edge_cases,
        (None, random_text(9, 99)),
    ]
    data_dir = write_dataset(spark, tmp_path_factory.mktemp("corpus"), texts)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_quality_filter_drops_only_low_quality_documents(results):
    expected = [*GOOD_DOCS, *DOCS_WITH_SHARED_PASSAGE, 300, 2, 301, 302, 303, None]
    assert ids(results["quality_classifier"]) == Counter(expected)


def test_near_dedup_keeps_one_document_per_group(results):
    assert ids(results["simhash_near_dedup"]) == Counter(
        [*GOOD_DOCS, *DOCS_WITH_SHARED_PASSAGE, 301, 302, None]
    )


def test_substring_dedup_keeps_passage_only_in_first_document(results):
    before, after = (
        set(results[name]) for name in ("simhash_near_dedup", "substring_dedup")
    )
    (changed,) = after - before
    assert ids(before - after) == Counter([201, 301])
    assert (changed.text, changed.n_chars) == (
        random_text(200, 201),
        len(random_text(200, 201)),
    )


def test_source_mixing_emits_unchanged_rows_at_most_twice(results):
    assert set(results["source_mixing"]) <= set(results["substring_dedup"])
    assert max(ids(results["source_mixing"]).values()) == 2


def test_packing_includes_every_resampled_row(results):
    first_pieces = [piece for piece in results["packing"] if piece.start == 0]
    assert ids(first_pieces) == ids(results["source_mixing"])


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [])).count() == 0
