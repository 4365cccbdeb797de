"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from obralens.llm import pieces, queries
from obralens.llm.bpe import BytePairCodec, Vocabulary, merge_bytes, read_ranks
from obralens.llm.corpus import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, table, collect_sorted_tuples

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"as1.,' \n\t\xa0\x85\x1c\u2003é«”日", "'s", "'ll"])
).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    options = {
        "pat_str": pieces.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    encoding = tiktoken.Encoding("expected", **options)
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_tokenizer_path(queries.RANKS_FILE))


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_pretokenization_preserves_token_ids(vocabulary, expected_ids, texts):
    tokens = vocabulary.encode(pa.array(texts, pa.string()))
    assert tokens.to_arrow().to_pylist() == list(map(expected_ids, texts))


@settings(deadline=None)
@given(text=st.text())
def test_arbitrary_text_round_trips_to_utf8_bytes(vocabulary, text):
    assert vocabulary.decode(vocabulary.encode(pa.array([text]))).to_pylist() == [
        text.encode()
    ]


def test_all_unicode_letters_numbers_and_whitespace_match_tiktoken(
    vocabulary, expected_ids
):
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The apostrophe is grouped with a preceding symbol, but with the "s" after a letter or number.
    texts = [f"{character}'s" for character in characters]
    actual_ids = vocabulary.encode(pa.array(texts)).to_arrow().to_pylist()
    assert [
        text for text, ids in zip(texts, actual_ids) if ids != expected_ids(text)
    ] == []


def test_cache_eviction_preserves_token_ids(ranks, expected_ids, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_REMEMBERED_BYTES", 1_000)
    small_cache_vocabulary = Vocabulary(ranks)
    for text in (prose(seed, 100, n_distinct=60) for seed in range(4)):
        assert small_cache_vocabulary.encode(
            pa.array([text])
        ).ids.tolist() == expected_ids(text)


def test_merges_lowest_rank_first_with_leftmost_tie_break():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert merge_bytes(b"aaa", ranks) == [3, 0]
    assert merge_bytes(b"aab", ranks) == [0, 2]


def test_edge_case_rows_round_trip_without_shuffle(spark, codec, expected_ids):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), "a"]
    df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [(None, text) for text in texts])
    )
    for result in (codec.decode(codec.encode(df)), codec.round_trip(df)):
        assert "Exchange" not in get_physical_plan(result)
        assert [
            tuple(row) for row in result["token_ids", "decoded", "row"].collect()
        ] == [(expected_ids(text), (text or "").encode(), "row") for text in texts]
    assert codec.round_trip(documents(spark, [])).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark, codec, expected_ids):
    df = table(
        spark,
        "token_ids array<int>",
        [(None,), ([None, -5, *expected_ids("a"), 10**9],)],
    )
    assert collect_sorted_tuples(codec.decode(df), "decoded") == [(b"",), (b"a",)]


def test_sample_digests_match_reference(spark, tiny_dir, expected_ids):
    expected = []
    for row in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        ids = np.array(expected_ids(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(queries.byte_pair_digests(spark, tiny_dir)) == sorted(
        expected
    )
