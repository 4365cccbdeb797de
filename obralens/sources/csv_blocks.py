"""Read CSV files in parallel blocks without shuffling their records.

Whether a newline ends a record depends on all preceding quotes. Each block is therefore probed for
both initial quote states: outside and inside a quoted field. A window over the probe results (one
row per block) then resolves the actual state, which gives the offset and number of the block's first
record. Each task then reads only its own records. Single-block files need no probing and are read
only once.
"""

import codecs
import io
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from obralens.session import get_shuffle_partitions
from obralens.sources.storage import checkpoint_reliably, get_task_filesystem

TASKS_PER_PARTITION = 4

HEADER_READ_BYTES = 2_048

# Magic bytes for gzip, bzip2, zip, xz, zstd and lz4.
_COMPRESSION_MAGIC = re.compile(
    rb"\x1f\x8b|BZh[1-9]1AY&SY|PK\x03\x04|\xfd7zXZ\x00|\x28\xb5\x2f\xfd|\x04\x22\x4d\x18"
)

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'

_BYTE_OFFSET_TYPE = pa.int64()
_PROBE_RESULT_TYPE = pa.struct(
    {
        "first_byte": _BYTE_OFFSET_TYPE,
        "n_records": pa.int64(),
        "ends_quoted": pa.bool_(),
    }
)
_PROBE_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "length": _BYTE_OFFSET_TYPE,
        "start": _BYTE_OFFSET_TYPE,
        "outside": _PROBE_RESULT_TYPE,
        "inside": _PROBE_RESULT_TYPE,
    }
)
_RECORD_SCHEMA = "file_name string, record_no bigint, record_text binary"


def compute_record_ranges(
    files_df: DataFrame, block_bytes: int, n_tasks: int
) -> DataFrame:
    """Split files (`uri`, `length`) into record-aligned byte ranges of about one block each.

    Each range spans `first_byte` to `end_byte` and starts at record number `first_record`.
    `n_tasks` is the number of tasks for probing multi-block files, or 0 if there are no such files.
    """
    is_single_block = col("length") <= block_bytes
    ranges_df = files_df.where(is_single_block).selectExpr(
        "uri", "0L AS first_byte", "length AS end_byte", "0L AS first_record"
    )
    if n_tasks:
        return ranges_df.union(
            _compute_ranges_by_probing(
                files_df.where(~is_single_block), block_bytes, n_tasks
            )
        )
    return ranges_df


def read_records(ranges_df: DataFrame, n_tasks: int) -> DataFrame:
    """Read byte ranges into rows of `file_name`, `record_no` and `record_text`.

    `ranges_df` must include a `file_name` column.
    """
    records_df = _repartition_blocks(ranges_df, n_tasks).mapInArrow(
        _read_range_batches, _RECORD_SCHEMA
    )
    return records_df.withColumn("record_text", col("record_text").cast("string"))


def read_headers(files_df: DataFrame, n_tasks: int) -> DataFrame:
    """Return the `uri` and `record_text` of each file's first record, reading little beyond it.

    Compressed files cannot be read in blocks and are rejected regardless of name or size.
    """
    uris_df = _repartition_blocks(files_df.select("uri"), n_tasks)
    headers_df = uris_df.mapInArrow(
        _read_header_batches, "uri string, record_text binary"
    )
    return headers_df.withColumn("record_text", col("record_text").cast("string"))


def read_file_header(file: io.RawIOBase) -> bytes | None:
    """Return the first record of an open file, or None if it has no records."""
    buffer = b""
    while True:
        chunk = file.read(max(len(buffer), HEADER_READ_BYTES))
        buffer += chunk
        content = buffer.removeprefix(codecs.BOM_UTF8)
        starts, ends, _ = _LineIndex(content).records(begins_quoted=False)
        if len(starts) and (ends[0] < len(content) or not chunk):
            return content[starts[0] : ends[0]]
        if not chunk:
            return None


def _compute_ranges_by_probing(
    files_df: DataFrame, block_bytes: int, n_tasks: int
) -> DataFrame:
    block_offsets = sequence(lit(0), col("length") - 1, lit(block_bytes))
    blocks_df = files_df.select("uri", "length", explode(block_offsets).alias("start"))
    probe_batches = partial(_probe_blocks, block_bytes)
    probes_df = _repartition_blocks(blocks_df, n_tasks).mapInArrow(
        probe_batches, from_arrow_schema(_PROBE_SCHEMA)
    )

    file_window = Window.partitionBy("uri").orderBy("start")
    resolved_probe = when(col("begins_quoted"), col("inside")).otherwise(col("outside"))
    return checkpoint_reliably(
        _with_quote_state(probes_df, file_window)
        .select("uri", "length", "start", inline(array(resolved_probe)))
        .where(col("n_records") > 0)
        .select(
            "uri",
            "first_byte",
            coalesce(lead("first_byte").over(file_window), "length").alias("end_byte"),
            (F.sum("n_records").over(file_window) - col("n_records")).alias(
                "first_record"
            ),
        )
    )


def _repartition_blocks(blocks_df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition explicitly, since Spark cannot tell that each small row represents megabytes of I/O."""
    max_tasks = get_shuffle_partitions(blocks_df.sparkSession) * TASKS_PER_PARTITION
    return (
        blocks_df.repartition(min(n_tasks, max_tasks))
        if n_tasks > 1
        else blocks_df.coalesce(1)
    )


def _with_quote_state(probes_df: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Add `begins_quoted`, derived from each block's final quote state for both initial states.

    A block preserves the state, toggles it, or resets it (ends in the same state either way). The
    state after a block is therefore that of the last reset, or unquoted if there is none, inverted
    once for each subsequent toggle.
    """
    end_if_outside = col("outside.ends_quoted")
    end_if_inside = col("inside.ends_quoted")
    is_toggled = col("flipped")
    reset_state = when(end_if_outside == end_if_inside, end_if_outside != is_toggled)
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(file_window), lit(False)
    )
    return (
        probes_df.withColumn(
            "flipped",
            count_if(end_if_outside & ~end_if_inside).over(file_window) % 2 == 1,
        )
        .withColumn("ends_quoted", last_reset_state != is_toggled)
        .withColumn(
            "begins_quoted", lag("ends_quoted", default=False).over(file_window)
        )
    )


def _probe_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            offset, text = _read_block_lines(block["uri"], block["start"], block_bytes)
            line_index = _LineIndex(text)
            probe_results = {
                "outside": _probe_lines(line_index, offset, False),
                "inside": _probe_lines(line_index, offset, True),
            }
            yield pa.RecordBatch.from_pylist([block | probe_results], _PROBE_SCHEMA)


def _read_block_lines(uri: str, start: int, block_bytes: int) -> tuple[int, bytes]:
    """Return the starting offset and full content of the lines that begin in the block."""
    with io.BufferedReader(_open(uri)) as file:
        if start:
            file.seek(start - 1)
            file.readline(block_bytes + 1)
        elif file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
            file.seek(0)
        offset = file.tell()
        if start and offset == start + block_bytes:
            return offset, b""
        return (
            offset,
            file.read(max(start + block_bytes - offset - 1, 0)) + file.readline(),
        )


class _LineIndex:
    """Index of newline offsets and their quote states, for text that starts at a line boundary.

    A quote opens a quoted field only at the start of a field. An even-length run of quotes therefore
    preserves the state, an odd-length run at the start of a field toggles it, and any other
    odd-length run resets it to unquoted.
    """

    def __init__(self, text: bytes):
        # The sentinel newline terminates the last line and, at index -1, precedes the first.
        self._data = np.frombuffer(text + b"\n", np.uint8)
        self._breaks = np.flatnonzero(self._data == _LINE_FEED)
        quote_offsets = np.flatnonzero(self._data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
        odd_run_offsets = quote_offsets[
            run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
        ]
        is_toggle = np.append(
            False, np.isin(self._data[odd_run_offsets - 1], (_COMMA, _LINE_FEED))
        )
        last_reset = np.maximum.accumulate(
            np.where(is_toggle, 0, np.arange(len(is_toggle)))
        )
        n_toggles = np.cumsum(is_toggle)
        run_index = np.searchsorted(odd_run_offsets, self._breaks)
        self._is_flipped = (
            n_toggles[run_index] - n_toggles[last_reset[run_index]]
        ) % 2 == 1
        self._is_pinned = last_reset[run_index] > 0

    def records(self, begins_quoted: bool) -> tuple[np.ndarray, np.ndarray, bool]:
        """Return start and end offsets of records that begin in the text, and whether it ends quoted."""
        is_quoted = self._is_flipped ^ (begins_quoted & ~self._is_pinned)
        ends = self._breaks[np.append(~is_quoted[:-1], True)]
        starts = np.append(0, ends[:-1] + 1)
        is_record = ends - starts > (self._data[starts] == _RETURN)
        is_record[0] &= not begins_quoted
        return starts[is_record], ends[is_record], bool(is_quoted[-1])


def _probe_lines(line_index: _LineIndex, offset: int, begins_quoted: bool) -> dict:
    starts, _, ends_quoted = line_index.records(begins_quoted)
    first_byte = offset + starts[0] if len(starts) else None
    return {
        "first_byte": first_byte,
        "n_records": len(starts),
        "ends_quoted": ends_quoted,
    }


def _read_range_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            with _open(byte_range["uri"]) as file:
                text = file.read_at(
                    byte_range["end_byte"] - byte_range["first_byte"],
                    byte_range["first_byte"],
                )
            records = _split_records(
                text if byte_range["first_byte"] else text.removeprefix(codecs.BOM_UTF8)
            )
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(byte_range["file_name"], len(records)),
                    "record_no": byte_range["first_record"] + np.arange(len(records)),
                    "record_text": records,
                }
            )


def _split_records(text: bytes) -> pa.Array:
    starts, ends, _ = _LineIndex(text).records(begins_quoted=False)
    offsets = np.append(0, np.column_stack([starts, ends]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    separators_and_records = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )
    return separators_and_records.take(np.arange(1, len(offsets), 2)).cast(pa.binary())


def _read_header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["uri"].to_pylist():
            with _open(uri) as file:
                header = read_file_header(file)
            if header and _COMPRESSION_MAGIC.match(header):
                raise ValueError(f"{unquote(uri)} is compressed; unpack it first")
            if header:
                yield pa.record_batch({"uri": [uri], "record_text": [header]})


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = get_task_filesystem(unquote(uri))
    return filesystem.open_input_file(path)
