"""Round-trip tests for token files against whole-text encoding by the tokenizers library."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from obralens.llm import queries
from obralens.llm.corpus import resolve_tokenizer_path
from obralens.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

SHORT_LAYOUT = TokenFileLayout(end_id=0, sequence_length=16, sequences_per_batch=3)


def expected_layout_rows(
    rows: list[tuple], tokenizer_file: str = queries.TOKENIZER_FILE, end_id: int = 0
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    offset = 0
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return expected


def read_in_order(spark, token_dir) -> list[tuple]:
    return [
        tuple(row)
        for row in read_documents(spark, str(token_dir)).orderBy("start").collect()
    ]


@pytest.mark.parametrize(
    ("name", "layout"),
    [
        (queries.TOKENIZER_FILE, SHORT_LAYOUT),
        ("word_bpe_49k.json", TokenFileLayout(end_id=70_000)),
    ],
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, layout):
    texts = [*EDGE_CASE_TEXTS, "!!! !", "a\n\n<|endoftext|> b", prose(1, 20_000)]
    rows = [
        *enumerate(texts, start=-3),
        (99, "a"),
        (99, "a"),
        (99, "b"),
        (None, "last"),
    ]
    reversed_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, reversed(rows))
    )
    write_token_files(reversed_df, str(tmp_path), resolve_tokenizer_path(name), layout)
    assert read_in_order(spark, tmp_path) == expected_layout_rows(
        rows, name, layout.end_id
    )


def test_sequence_reads_are_zero_copy(spark, tmp_path):
    texts = [prose(seed, seed * 3) for seed in range(40)]
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    write_token_files(
        documents(spark, texts), str(tmp_path), tokenizer_path, SHORT_LAYOUT
    )
    token_stream = []
    for shard in read_manifest(spark, str(tmp_path)).orderBy("shard").collect():
        assert shard.first_token == len(token_stream)
        schema = pa.ipc.open_file(tmp_path / shard.file).schema
        assert schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
        with TokenFile((tmp_path / shard.file).as_uri()) as token_file:
            assert len(token_file) == shard.n_sequences
            baseline_bytes = pa.total_allocated_bytes()
            for ids, mask in map(token_file.sequence, range(len(token_file))):
                assert (
                    not ids.flags.owndata
                    and pa.total_allocated_bytes() <= baseline_bytes
                )
                token_stream += ids[mask.to_pylist()].tolist()
    assert token_stream == [
        token
        for *_, ids in expected_layout_rows(list(enumerate(texts)))
        for token in ids
    ]


def test_ignores_orphaned_files_and_rejects_existing_output(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    write_args = documents(spark, ["a"]), str(tmp_path), tokenizer_path, SHORT_LAYOUT
    shard_file = write_token_files(*write_args).first().file
    shutil.copy(tmp_path / shard_file, tmp_path / "tokens-000000-lost.arrow")
    assert read_in_order(spark, tmp_path) == expected_layout_rows([(0, "a")])
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


@pytest.mark.parametrize("ending", ["''", "id"])
def test_skewed_doc_id_is_spread_across_files(spark, tmp_path, ending):
    docs_df = spark.range(3_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        f"'All texts start alike. ' || {ending} AS text",
    )
    manifest_df = write_token_files(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        SHORT_LAYOUT,
    )
    doc_counts = [shard.n_documents for shard in manifest_df.collect()]
    assert sum(doc_counts) == 3_000 and max(doc_counts) < 600


def test_specials_as_text_prevents_end_token_injection(spark, tmp_path):
    text = "one <|endoftext|> two"
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    write_args = (
        documents(spark, [text]),
        str(tmp_path),
        tokenizer_path,
        TokenFileLayout(end_id=50_256),
    )
    write_token_files(*write_args, specials_as_text=True)
    [(*_, ids)] = read_in_order(spark, tmp_path)
    assert (
        ids.count(50_256) == 1
        and Tokenizer.from_file(tokenizer_path).decode(ids) == text
    )


def test_empty_input_produces_no_token_files(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER_FILE)
    assert write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path, SHORT_LAYOUT
    ).isEmpty()
    assert read_in_order(spark, tmp_path) == []


def test_sample_index_matches_reference(spark, tiny_dir):
    columns = (
        pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    assert collect_sorted_tuples(queries.token_file_index(spark, tiny_dir)) == [
        (*index_fields, zlib.crc32(np.array(ids, "<u4")))
        for *index_fields, ids in expected_layout_rows(
            list(zip(columns["doc_id"], columns["text"]))
        )
    ]
