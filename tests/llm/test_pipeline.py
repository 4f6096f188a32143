"""Each corpus pipeline stage filters out only the documents it targets."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendsort.operators.lookup import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import load

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# IDs each stage retains from the edge-case texts (with 3 and 4 duplicated) plus two all-null rows.
# The sample's models reject all texts without letters, and classify only "a" and "ha ha ..." as a known language.
EDGE_CASE_RETAINED_IDS = {
    "quality": [3, 3, 5, 6, 7, 8, 9, 10],
    "language": [3, 3, 9],
    "near_duplicates": [None, 0, 1, 2, 3, 4, 5, 6, 8, 9, 10],
    "decontamination": [None, None, 3, 4, *range(11)],
}


def test_each_stage_drops_its_injected_document(spark, larger_dir):
    good_ids = {row["doc_id"] for row in load(larger_dir, "labels") if row["quality"]}
    texts = [
        row["text"]
        for row in load(larger_dir, "documents")
        if row["doc_id"] in good_ids and row["lang"] == "en"
    ]
    first, second, third = [text for text in texts if 1_000 < len(text) < 3_000][:3]
    eval_text = max((row["text"] for row in load(larger_dir, "benchmark")), key=len)
    # Synthetic bad documents: low-quality text, ciphertext in no language, a near-duplicate and a benchmark leak.
    cipher = str.maketrans("abcdefghijklmnopqrstuvwxyz", "zyxwvutsrqponmlkjihgfedcba")
    injected = [
        third.upper().replace(" ", "!! "),
        third.translate(cipher),
        first + " The end.",
        f"{third} {eval_text}",
    ]
    docs_df = create_small_table(
        spark,
        [(i, text, "en", "a", 0) for i, text in enumerate([first, second, *injected])],
        SCHEMA,
    )
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        filtered_df = stage(spark, docs_df, larger_dir)
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = create_small_table(spark, sorted(filtered_df.collect()), SCHEMA)
        assert [row.doc_id for row in docs_df.collect()] == [
            0,
            1,
            *range(3 + stage_index, 6),
        ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, sample_dir, name, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5] * 2
    docs_df = with_clashing_columns(create_small_table(spark, rows + rows[3:5], SCHEMA))
    result = stage(spark, docs_df, sample_dir).collect()
    if name == "tokens":
        assert [row.round_trips for row in result] == [True] * docs_df.count()
    else:
        assert set(result) <= set(docs_df.collect())
        assert Counter(row.doc_id for row in result) == Counter(
            EDGE_CASE_RETAINED_IDS[name]
        )
    assert (
        stage(spark, create_small_table(spark, [], SCHEMA), sample_dir).collect() == []
    )


def test_run_retains_clean_documents(spark, sample_dir):
    token_rows = corpus_pipeline.run(spark, sample_dir).collect()
    texts = {row["doc_id"]: row["text"] for row in load(sample_dir, "documents")}
    retained_ids = {row.doc_id for row in token_rows}
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in token_rows
    )
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(token_rows)
        > 0.65 * len(texts)
    )
    assert (
        sum(
            row["doc_id"] in retained_ids
            for row in load(sample_dir, "labels")
            if not row["quality"]
        )
        <= 2
    )


def test_run_retains_only_requested_languages(spark, sample_dir):
    languages = {row["doc_id"]: row["lang"] for row in load(sample_dir, "documents")}
    result = corpus_pipeline.run(spark, sample_dir, languages=["de", "fr"]).collect()
    assert {languages[row.doc_id] for row in result} == {"de", "fr"}


def test_run_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
