"""Store token ids in Arrow IPC files of fixed-length sequences, for zero-copy random access.

Documents are concatenated in `doc_id` order and packed into sequences. Each range partition of
documents is written to one file, with one row per sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask  fixed-size list of booleans, false for the padding at the end of the file
    doc_ids         ids of the documents that end in this sequence
    doc_ends        exclusive end offset of each of those documents within the sequence

Each task attempt writes to a unique file name. Only files listed in the `manifest` table belong to
the dataset, and Spark commits that table last, so failed or retried tasks do not affect the data.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    spark_partition_id,
    substring,
    xxhash64,
)
from tokenizers import Tokenizer

from obralens.llm.bpe import read_vocabulary
from obralens.llm.corpus import WorkerCache, configure_corpus_session
from obralens.llm.pieces import TOKEN_ID_DTYPE, PieceEncoder, TokenIds, token_ids_type
from obralens.llm.words import to_list_array, lengths_to_offsets
from obralens.session import get_shuffle_partitions
from obralens.sources.storage import (
    list_folder,
    qualify_path,
    read_stored_table,
    stored,
    get_task_filesystem,
)

MANIFEST_SCHEMA = (
    "shard int, file string, n_documents bigint, n_sequences bigint, n_tokens bigint"
)

DOCUMENTS_PER_FILE = 200_000


@dataclass(frozen=True)
class TokenFileLayout:
    """Sequence packing settings. Every batch but a file's last has `sequences_per_batch` rows."""

    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    padding_id: int = 0


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    layout: TokenFileLayout,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize `text` with a `tokenizer.json`, write shards to a new folder, return the manifest.

    The only special token added is the end id after each document. Special tokens that appear in
    the text are encoded as their ids, unless `specials_as_text` is set to prevent token injection.
    Null or empty text produces only the end id. Rows with duplicate `doc_id` values are all written,
    ordered by text prefix and then text hash, and null ids sort last. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    output_path = qualify_path(spark, folder)
    tokenizer_json = read_vocabulary(tokenizer_path).decode()
    tokenizer = WorkerCache(spark, lambda: _Tokenizer(tokenizer_json, specials_as_text))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"], tokenizer.get().encode(batch["text"]))
            for batch in batches
        )
        max_token_id = max(tokenizer.get().largest_id, layout.end_id, layout.padding_id)
        sequences = _iter_sequence_batches(
            encoded, layout, "<u2" if max_token_id < 2**16 else "<u4"
        )
        if (first_batch := next(sequences, None)) is not None:
            yield _write_file(
                output_path, first_batch.schema, chain([first_batch], sequences)
            )

    n_files = max(
        get_shuffle_partitions(spark), math.ceil(documents.count() / DOCUMENTS_PER_FILE)
    )
    sort_keys = asc_nulls_last("doc_id"), substring("text", 1, 16), xxhash64("text")
    sorted_df = (
        documents.select(col("doc_id").cast("bigint"), "text")
        # The source partition id lets range partitioning split runs of identical rows.
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(n_files, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    return stored(
        sorted_df.mapInArrow(write_shard, MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its global offsets in `first_token` and `first_sequence`."""
    cumulative_window = Window.orderBy("shard")
    return read_stored_table(spark, f"{folder}/manifest").withColumns(
        {
            "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - col("n_sequences"),
        }
    )


def read_documents(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read documents as `doc_id`, `start`, `n_tokens` and `token_ids`, including the end id.

    `start` is the document's global token offset, excluding padding.
    """
    input_path = qualify_path(configure_corpus_session(spark), folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_offset = shard["first_token"]
            with TokenFile(f"{input_path}/{shard['file']}") as file:
                for doc_ids, tokens in file.documents():
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": token_offset + tokens.offsets[:-1],
                            "n_tokens": np.diff(tokens.offsets),
                            "token_ids": tokens.to_arrow(packed),
                        }
                    )
                    token_offset += len(tokens.ids)

    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {token_ids_type(packed)}"
    shards = read_manifest(spark, folder).repartitionById(
        get_shuffle_partitions(spark), "shard"
    )
    return shards.mapInArrow(read_shards, schema)


class TokenFile:
    """Reader for a single token file, for use in training. Local files are memory-mapped."""

    def __init__(self, path: str) -> None:
        filesystem, location = get_task_filesystem(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._source = (
            pa.memory_map(location)
            if is_local
            else filesystem.open_input_file(location)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return (
            last_index * self._per_batch + self._reader.get_batch(last_index).num_rows
        )

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask in constant time."""
        batch_index, row = divmod(index, self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, TokenIds]]:
        """Yield the ids and tokens of the documents that end in each batch."""
        sequence_length = self._reader.schema.field("input_ids").type.list_size
        pending_chunks = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            pending_chunks.append(batch["input_ids"].flatten().to_numpy())
            row_indices = batch["doc_ends"].value_parent_indices().to_numpy()
            if len(row_indices):
                ids = np.concatenate(pending_chunks)
                ends = (
                    row_indices * sequence_length
                    + batch["doc_ends"].flatten().to_numpy()
                )
                ends += len(ids) - len(pending_chunks[-1])
                yield batch["doc_ids"].flatten(), TokenIds(
                    ids[: ends[-1]], np.append(0, ends)
                )
                pending_chunks = [ids[ends[-1] :]]


class _Tokenizer:
    """Wrapper for a `tokenizers` tokenizer that deduplicates pieces before encoding when safe."""

    def __init__(self, tokenizer_json: str, specials_as_text: bool) -> None:
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.encode_special_tokens = specials_as_text
        self._library.no_truncation()
        self._library.no_padding()
        self.largest_id = max(self._library.get_vocab().values())
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._pieces = (
            PieceEncoder(self._encode, added_tokens)
            if _splits_by_pattern(config)
            else None
        )

    def encode(self, texts: pa.Array) -> TokenIds:
        if self._pieces:
            return self._pieces.encode(texts)
        return self._encode(texts.fill_null("").to_pylist())

    def _encode(self, texts: list[str], batch_size: int = 256) -> TokenIds:
        """Encode texts independently, batched as one pre-tokenized sequence to reduce overhead."""
        ids, lengths = [], []
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size]
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return TokenIds(np.array(ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths))


def _splits_by_pattern(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not config["model"].get("dropout")
    )


def _iter_sequence_batches(
    encoded: Iterable[tuple[pa.Array, TokenIds]], layout: TokenFileLayout, dtype: str
) -> Iterator[pa.RecordBatch]:
    capacity = layout.sequence_length * layout.sequences_per_batch
    ids = np.empty(0, dtype)
    ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch_doc_ids, tokens in encoded:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        ends = np.append(ends, len(ids) + np.cumsum(np.diff(tokens.offsets) + 1))
        ids = np.append(
            ids, np.insert(tokens.ids.astype(dtype), tokens.offsets[1:], layout.end_id)
        )
        while len(ids) >= capacity:
            n_complete = np.searchsorted(ends, capacity, side="right")
            yield _build_sequence_batch(
                ids[:capacity], doc_ids[:n_complete], ends[:n_complete], layout
            )
            ids = ids[capacity:]
            doc_ids = doc_ids[n_complete:]
            ends = ends[n_complete:] - capacity
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, ends, layout)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray, layout: TokenFileLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.padding_id)
    mask = np.arange(len(padded)) < len(ids)
    doc_offsets = np.searchsorted(
        ends, np.arange(0, len(padded) + 1, length), side="right"
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "doc_ids": to_list_array(doc_ids, doc_offsets),
        "doc_ends": to_list_array(
            ((ends - 1) % length + 1).astype(np.int32), doc_offsets
        ),
    }
    metadata = {"sequences_per_batch": str(layout.sequences_per_batch)}
    return pa.record_batch(columns, metadata=metadata)


def _write_file(
    folder: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> pa.RecordBatch:
    shard_id = TaskContext.get().partitionId()
    file_name = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
    filesystem, location = get_task_filesystem(folder)
    filesystem.create_dir(location)
    n_documents = n_sequences = n_tokens = 0
    with filesystem.open_output_stream(f"{location}/{file_name}") as stream:
        with pa.ipc.new_file(stream, schema) as writer:
            for batch in batches:
                writer.write_batch(batch)
                n_documents += len(batch["doc_ids"].flatten())
                n_sequences += batch.num_rows
                n_tokens += batch["attention_mask"].flatten().true_count
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [file_name],
            "n_documents": [n_documents],
            "n_sequences": [n_sequences],
            "n_tokens": [n_tokens],
        }
    )
