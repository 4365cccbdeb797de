"""Tests for the corpus pipeline, using a synthetic corpus with a case for each stage."""

import pytest

import corpus_pipeline
from obralens.llm.corpus import read_corpus, saved
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import collect_sorted_tuples, write_parquet

PASSAGE = "\n".join(prose(seed, 20) for seed in (501, 502, 503))
QUESTION = prose(504, 12)

CASES = {
    1_000: f"{prose(1_000, 50)} zzzt zzzt zzzt",
    1_001: f"{PASSAGE}\n{prose(1_001, 50)}",
    1_002: f"{prose(1_002, 50)}\n{PASSAGE}",
    1_003: PASSAGE,
    1_004: prose(1_004, 30_000),
    1_005: prose(1_004, 29_000),
    1_006: f"{prose(1_006, 50)} {QUESTION.upper()}?",
    1_007: None,
    1_008: "",
    None: prose(1_009, 50),
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labelled_texts = {
        doc_id: prose(doc_id, 50) + " zzzt" * 3 * (doc_id % 2) for doc_id in range(100)
    }
    rows = [
        (doc_id, text, text and len(text) or 0)
        for doc_id, text in (labelled_texts | CASES).items()
    ]
    tables = {
        "documents": ("doc_id bigint, text string, n_chars bigint", [*rows, rows[0]]),
        "labels": (
            "doc_id bigint, toxic int",
            [(doc_id, doc_id % 2) for doc_id in labelled_texts],
        ),
        "benchmark": ("item_id bigint, text string", [(1, QUESTION)]),
    }
    for name, schema_and_rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", *schema_and_rows)
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs_df = with_conflicting_columns(read_corpus(spark, corpus_dir, "documents"))
    dropped_ids_by_stage = [{1_000, *range(1, 100, 2)}, {1_003}, {1_005}, {1_006}]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        filtered_df = saved(stage(spark, docs_df, corpus_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert {*collect_sorted_tuples(docs_df, "doc_id")} - {
            *collect_sorted_tuples(filtered_df, "doc_id")
        } == set(zip(expected))
        docs_df = filtered_df
    deduplicated_text = prose(1_002, 50)
    assert collect_sorted_tuples(
        docs_df.where("doc_id = 1002"), "text", "n_chars", "toxic", "document"
    ) == [(deduplicated_text, len(deduplicated_text), "toxic", "document")]
    encoded_df = corpus_pipeline.encode(spark, docs_df, corpus_dir)
    assert collect_sorted_tuples(
        encoded_df.where("lossless"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_every_stage_handles_empty_input(spark, corpus_dir):
    empty_df = read_corpus(spark, corpus_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_df, corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_rerun_resumes_after_last_completed_stage_unless_inputs_change(
    spark, tmp_path, monkeypatch
):
    def run_pipeline(first_predicate: str, second_predicate: str) -> list[tuple]:
        stages = [
            ("first", lambda spark, df, data_dir: df.where(first_predicate)),
            ("second", lambda spark, df, data_dir: df.where(second_predicate)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        stage_outputs = corpus_pipeline.run_stages(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return collect_sorted_tuples(stage_outputs["second"])

    for name in corpus_pipeline.TABLES:
        write_parquet(tmp_path / f"{name}.parquet", "doc_id bigint", zip(range(3)))
    failing_predicate = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id > 0", failing_predicate)
    assert run_pipeline(failing_predicate, "doc_id != 1") == [(2,)]

    write_parquet(tmp_path / "documents.parquet", "doc_id bigint", zip(range(4)))
    assert run_pipeline("doc_id > 0", "doc_id != 1") == [(2,), (3,)]


def test_pipeline_retains_most_sample_documents(spark, tiny_dir):
    result = corpus_pipeline.run(spark, tiny_dir).toPandas()
    assert 120 < len(result) < 190 and result.doc_id.is_unique and result.lossless.all()
    assert (result.token_ids.map(len) == result.n_tokens).all()
