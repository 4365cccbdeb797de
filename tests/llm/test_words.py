"""Tests for word tokenization and hashing, perfect hashing, and record packing."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from obralens.llm.parcels import Parcel
from obralens.llm.perfect_hash import PerfectHash
from obralens.llm.words import WHITESPACE, Words
from tests.llm.corpus import tokenize_words


@given(st.lists(st.none() | st.text("aAbé\0 \n\xa0", max_size=40), max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], WHITESPACE)
    expected = [tokenize_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_chunk_order():
    a, b, c = (letter * 8 for letter in "abc")
    words = Words.of(pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c}"]), WHITESPACE)
    assert len(set(words.hashes())) == 3


@given(
    st.lists(st.binary(max_size=20), min_size=1, max_size=200, unique=True), st.binary()
)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys, probe_key):
    table = PerfectHash(pa.array(keys, pa.binary()))
    assert sorted(table.slots(pa.array(keys, pa.binary()))) == list(range(len(keys)))
    expected = [*range(len(keys)), keys.index(probe_key) if probe_key in keys else -1]
    assert table.find(pa.array([*keys, probe_key], pa.binary())).tolist() == expected


def test_packing_preserves_record_order_within_each_shard():
    parcel = Parcel(3, ("i4", "f8"))
    packed = parcel.pack(
        np.array([700, 0, 700]), np.array([1, 2, 3]), np.array([0.5, 1.5, 2.5])
    )
    assert packed["shard"].to_pylist() == [0, 700]
    assert [field.tolist() for field in parcel.unpack([packed])] == [
        [2, 1, 3],
        [1.5, 0.5, 2.5],
    ]
    assert not len(Parcel(4, ("i4",)).unpack([packed])[0])
