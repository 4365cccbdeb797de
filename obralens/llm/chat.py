"""Format conversations as training text with a loss mask, validated by round-trip parsing."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obralens.llm.chat_grammar import INSTRUCT, Template, Turn
from obralens.llm.corpus import configure_corpus_session

FORMATTED_SCHEMA = (
    "conv_id bigint, section bigint, part bigint, is_whole boolean, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)

CHARS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class ChatFormatConfig:
    """The chat template, the role to compute loss on, and limits for splitting long conversations.

    A section covers `turns_per_section` turn numbers and can be processed in its own task. Sections
    are split at turn boundaries into parts of about `chars_per_part` characters. Most conversations
    fit in one row.
    """

    template: Template = INSTRUCT
    loss_role: str = "assistant"
    turns_per_section: int = 1_024
    chars_per_part: int = 1_000_000


def format_conversations(
    turns: DataFrame, config: ChatFormatConfig = ChatFormatConfig()
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into `FORMATTED_SCHEMA` rows.

    A conversation's full text is its rows concatenated by section (nulls last) and part. `is_whole`
    is true if the row is in section 0 and is the conversation's only row. `loss_spans` holds the
    zero-based, end-exclusive code point range of each loss-role text within the row.

    Turns are ordered by number (nulls last), then role and text; duplicates are preserved. A null
    role or text is treated as empty. Null ids form one conversation. Other columns are ignored.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            first = next(section_rows)
            is_only_section = section == 0 and not first["is_notice"]
            section_rows = (
                section_rows if first["is_notice"] else chain([first], section_rows)
            )
            section_turns = (Turn(row["role"], row["text"]) for row in section_rows)
            parts = chain(_batch_rows(section_turns, config.chars_per_part), [None])
            for part, (part_turns, next_part) in enumerate(pairwise(parts)):
                text, parsed = config.template.render(part_turns)
                spans = [
                    (start, end)
                    for turn, start, end in parsed
                    if turn.role == config.loss_role
                ]
                is_whole = is_only_section and part == 0 and next_part is None
                yield conv_id, section, part, is_whole, text, spans

    sections_df = turns.select(
        col("conv_id").cast("bigint"),
        floor(col("turn") / config.turns_per_section).alias("section"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in Turn._fields),
    )
    # A sentinel row, sorted first in section 0, flags conversations that have other sections.
    split_ids_df = (
        sections_df.where(~col("section").eqNullSafe(0)).select("conv_id").distinct()
    )
    sentinels_df = split_ids_df.withColumns({"section": lit(0), "is_notice": lit(True)})
    sorted_df = (
        sections_df.unionByName(sentinels_df, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", desc("is_notice"), "turn", *Turn._fields
        )
    )
    return _map_partition_rows(sorted_df, render_partition, FORMATTED_SCHEMA)


def compute_conversation_digests(
    formatted_df: DataFrame, template: Template = INSTRUCT
) -> DataFrame:
    """Return `conv_id` and `DIGEST_SCHEMA` columns per conversation, using only its formatted rows.

    `turns_sha256` hashes each parsed turn's role and text, each followed by a newline. `loss_chars`
    and `loss_sha256` cover the unescaped text in the loss spans. `is_whole` rows are hashed before
    the shuffle. Hashing is sequential, so the parts of any other conversation are streamed through
    a single task, with only one part in memory at a time.
    """

    def digest_whole_rows(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            metadata = row["conv_id"], row["section"], row["part"], row["is_whole"]
            if row["is_whole"]:
                yield *metadata, None, None, *_compute_digests([row], template)
            else:
                yield *metadata, row["text"], row["loss_spans"], *[None] * len(
                    digest_columns
                )

    def finalize_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            first = next(parts)
            if first["is_whole"]:
                yield conv_id, *map(first.get, digest_columns)
            else:
                yield conv_id, *_compute_digests(chain([first], parts), template)

    digest_columns = StructType.fromDDL(DIGEST_SCHEMA).names
    sorted_df = (
        _map_partition_rows(
            formatted_df, digest_whole_rows, f"{FORMATTED_SCHEMA}, {DIGEST_SCHEMA}"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
    )
    return _map_partition_rows(
        sorted_df, finalize_digests, f"conv_id bigint, {DIGEST_SCHEMA}"
    )


def _compute_digests(parts: Iterable[dict], template: Template) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = 0
    for text, spans in map(itemgetter("text", "loss_spans"), parts):
        n_chars += len(text)
        for turn, _, _ in template.parse(text):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in spans:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars


def _map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's row iterator, using size-bounded Arrow batches."""
    configure_corpus_session(df.sparkSession)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(row for batch in batches for row in batch.to_pylist())
        for output_batch in _batch_rows(output_rows, CHARS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_batch, row_type))

    return df.mapInArrow(map_batches, schema)


def _batch_rows(rows: Iterable[tuple], target_chars: int) -> Iterator[list]:
    """Batch rows, flushing at `target_chars`. Row size is total string length plus 1 per field."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row) + sum(len(field) for field in row if isinstance(field, str))
        if size >= target_chars:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
