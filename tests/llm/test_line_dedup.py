"""Tests for sliding-window line deduplication against a single-pass, set-based reference."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import concat_ws, lit, spark_partition_id

from obralens.llm import queries
from obralens.llm.line_dedup import LINE_TRIM_CHARS, remove_repeated_lines
from obralens.session import session_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import column, get_physical_plan, table, collect_sorted_tuples


def expected_deduplicated_rows(texts: list[str | None]) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(LINE_TRIM_CHARS)
        ]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip(LINE_TRIM_CHARS) for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        expected.append(
            (doc_id, text and deduplicated_text, len(lines), len(removed_indices))
        )
    return expected


def test_removes_only_later_occurrences_of_three_or_more_consecutive_lines(spark):
    texts = ["a\nb\nc\nd", "x\n a\n\nb\r\nc\nd\ny", "a\nb\nz\nc\nd", "a\nb\nc"]
    texts.append("p\nq\nr\n-\np\nq\nr")
    result = remove_repeated_lines(documents(spark, texts))
    assert column(result, "text", by="doc_id") == [
        texts[0],
        "x\ny",
        texts[2],
        "",
        "p\nq\nr\n-",
    ]


def test_random_edge_case_and_long_texts_match_reference(at_scale):
    rng = random.Random(3)
    lines = ["", " ", "a", "a ", "A", "b", "ab", "ñ"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(rng.randrange(40)) for _ in range(150_000)),
    ]
    result = remove_repeated_lines(documents(at_scale, texts))
    assert not {"Python", "Arrow", "Broadcast"} & set(
        get_physical_plan(result).replace("Eval", " ").split()
    )
    assert collect_sorted_tuples(result) == expected_deduplicated_rows(texts)


def test_downstream_filter_does_not_recompute_split(spark):
    result = remove_repeated_lines(documents(spark, ["a"]))
    filtered_df = result.where("n_removed_lines = 0 OR text != ''")
    assert (
        get_physical_plan(filtered_df).count("split(")
        == get_physical_plan(result).count("split(")
        <= 2
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(None, "a\nb\nc"), (5, "a\nb\nc"), (5, "a\nb\nc")]
    )
    result = remove_repeated_lines(with_conflicting_columns(docs_df))
    assert collect_sorted_tuples(result, "doc_id", "text", "lines", "`a.b`") == [
        (None, "", "lines", "a.b"),
        *[(5, "a\nb\nc", "lines", "a.b")] * 2,
    ]
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_skewed_join_key_is_spread_across_partitions(at_scale):
    docs_df = at_scale.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "sha2(string(id), 256) AS url"
    )
    docs_df = docs_df.withColumn("text", concat_ws("\n", lit("a"), "doc_id", lit("c")))
    skew_join_config = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(at_scale, skew_join_config):
        result = (
            remove_repeated_lines(docs_df)
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert len(result) == 30_000 and not result.n_removed_lines.any()
    assert result.task.value_counts().max() < 3_000


def test_sample_deduplication_matches_reference(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_sorted_tuples(
        queries.deduplicated_lines(spark, sample_dir)
    ) == expected_deduplicated_rows(texts)
