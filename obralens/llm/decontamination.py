"""Detect benchmark contamination with an Aho-Corasick automaton, without shuffling documents.

Both inputs are normalised the same way: A-Z is lowercased and each run of non-alphanumeric ASCII
characters becomes one space. The automaton indexes every word n-gram (window) of each item.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from obralens.llm.corpus import WorkerCache, saved, with_struct_fields
from obralens.llm.words import NOT_ALPHANUMERIC, SPACE, Words, lengths_to_offsets

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# In each Python worker, an automaton uses about 50x the byte size of its windows in memory.
MAX_WINDOW_BYTES = 8 * 2**20

SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Add columns describing how each `text` overlaps the benchmark's (`item_id`, `text`) rows.

    n_words       word count; 0 for null text
    spans         maximal word ranges covered by matching windows, as word indices and as code
                  point offsets in the original text, both zero-based and end-exclusive
    n_hit         number of words in those spans
    item_ids      ids of the items with a matching window, as sorted distinct strings
    contaminated  whether any word matched

    Items shorter than a window form a single window, and items without words are ignored. A
    question and its answers may be separate rows with the same id. Items with a null id match but
    are not listed. All document rows are preserved, including duplicates, and output columns
    overwrite existing columns of the same name.

    The total window size is computed first. If it exceeds `max_window_bytes`, the windows are
    hash-partitioned across several automata, with one scan per automaton and the same result.
    """
    windows_df = build_benchmark_windows(benchmark, window_words)
    row_bytes = octet_length(concat_ws(" ", "window", "item_id"))
    n_passes = math.ceil(
        (windows_df.agg(F.sum(row_bytes)).first()[0] or 1) / max_window_bytes
    )

    empty_arrays = array().cast(from_arrow_type(pa.list_(SPAN_TYPE))), array().cast(
        "array<string>"
    )
    result_df = documents.withColumns(dict(zip(("spans", "item_ids"), empty_arrays)))
    for pass_idx in range(n_passes):
        shard_df = windows_df.where(
            pmod(xxhash64("window", "item_id"), n_passes) == pass_idx
        )
        result_df = _scan_documents(
            saved(result_df, "contamination") if pass_idx else result_df,
            shard_df.toArrow(),
        )

    n_hit = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    return result_df.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct pairs of normalised `window` and `item_id`, with ids cast to string."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowered, lit(WORD_PATTERN), 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return (
        benchmark.select(col("item_id").cast("string"), words.alias("words"))
        .where(size("words") > 0)
        .select(explode(windows).alias("window"), "item_id")
        .distinct()
    )


def _scan_documents(documents: DataFrame, windows: pa.Table) -> DataFrame:
    scanner = WorkerCache(documents.sparkSession, lambda: _Scanner(windows))

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan_udf(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        spans, item_ids = spans.to_pylist(), item_ids.to_pylist()
        for text_idx, ranges, matched_ids in scanner.get().scan(words):
            ranges += [
                (span["first_word"], span["end_word"]) for span in spans[text_idx]
            ]
            spans[text_idx] = _locate_spans(words, text_idx, _merged(ranges))
            item_ids[text_idx] = sorted(matched_ids.union(item_ids[text_idx]) - {None})
        columns = words.counts, spans, item_ids
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, SCAN_RESULT_TYPE)
        ]
        return pc.make_struct(*arrays, field_names=SCAN_RESULT_TYPE.names)

    return with_struct_fields(documents, scan_udf("text", "spans", "item_ids"))


class _Scanner:
    """Aho-Corasick matcher over UTF-8 bytes. Windows are space-padded to match whole words only."""

    def __init__(self, windows: pa.Table) -> None:
        ids_by_window = defaultdict(set)
        for window, item_id in zip(*windows.to_pydict().values()):
            ids_by_window[window].add(item_id)
        self._automaton = ahocorasick.Automaton()
        for window, item_ids in ids_by_window.items():
            key = f" {window} ".encode().decode("latin-1")
            self._automaton.add_word(key, (window.count(" ") + 1, frozenset(item_ids)))
        self._automaton.make_automaton()

    def scan(
        self, words: Words
    ) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Yield (text index, matched word ranges, item ids) for each text with a match."""
        if not len(self._automaton):
            return
        keep_mask = words.data != SPACE
        keep_mask[words.ends] = True
        normalised = " " + words.data[keep_mask].tobytes().decode("latin-1")
        space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        for text_idx, (first, end) in enumerate(zip(words.firsts, words.firsts[1:])):
            start = space_offsets[first]
            matches = list(
                self._automaton.iter(normalised[start : space_offsets[end] + 1])
            )
            if matches:
                match_ends, windows = zip(*matches)
                ends = (
                    np.searchsorted(space_offsets, start + np.array(match_ends)) - first
                ).tolist()
                ranges = [
                    (end - n_words, end) for end, (n_words, _) in zip(ends, windows)
                ]
                yield text_idx, ranges, set().union(
                    *{item_ids for _, item_ids in windows}
                )


def _merged(ranges: list[tuple[int, int]]) -> np.ndarray:
    starts, ends = np.array(sorted(ranges)).T
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    return np.array(
        [starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]]
    )


def _locate_spans(
    words: Words, text_idx: int, ranges: np.ndarray
) -> list[dict[str, int]]:
    """Add original-text code point offsets to word ranges, handling multi-byte characters."""
    base_offset, (starts, ends) = (
        words.offsets[text_idx],
        ranges + words.firsts[text_idx],
    )
    byte_to_char = lengths_to_offsets(
        words.data[base_offset : words.offsets[text_idx + 1]] & 0xC0 != 0x80
    )
    char_offsets = byte_to_char[
        np.array([words.starts[starts], words.ends[ends - 1]]) - base_offset
    ]
    return [
        dict(zip(SPAN_TYPE.names, span))
        for span in np.vstack([ranges, char_offsets]).T.tolist()
    ]
