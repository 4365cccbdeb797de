"""Pack small numeric records into compressed messages to reduce shuffle rows and bytes."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from obralens.session import get_shuffle_partitions

MESSAGE_SCHEMA = "shard int, kind int, payload binary"

Batches = Iterator[pa.RecordBatch]

# Above this shard count, messages are so small that their overhead exceeds a second shuffle's cost.
MAX_DIRECT_SHARDS = 32_768


@dataclass(frozen=True)
class Parcel:
    """A record type and its field dtypes. Shards receive messages in ascending `kind` order."""

    kind: int
    dtypes: tuple[str, ...]

    @property
    def addressed(self) -> "Parcel":
        """This record type with the destination shard prepended as the first field."""
        return Parcel(self.kind, ("i4", *self.dtypes))

    def pack(self, shards: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        """Serialise records into one `MESSAGE_SCHEMA` row per non-empty shard, preserving order."""
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
        )
        fields = [
            field.astype(dtype)[order] for field, dtype in zip(fields, self.dtypes)
        ]
        shards = shards[order].astype(np.int32)
        offsets = _borders(shards)
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(b"".join(field[start:end].tobytes() for field in fields))
            for start, end in pairwise(offsets)
        ]
        return pa.record_batch(
            {
                "shard": shards[offsets[:-1]],
                "kind": np.full(len(payloads), self.kind, np.int32),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
        """Deserialise the `MESSAGE_SCHEMA` rows of this `kind` into one array per field."""
        field_chunks = [[np.empty(0, dtype)] for dtype in self.dtypes]
        record_bytes = sum(chunks[0].itemsize for chunks in field_chunks)
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for payload in batch["payload"].filter(
                batch["kind"].to_numpy() == self.kind
            ):
                data, offset = decompress(payload.as_py()), 0
                for chunks, dtype in zip(field_chunks, self.dtypes):
                    chunks.append(
                        np.frombuffer(data, dtype, len(data) // record_bytes, offset)
                    )
                    offset += chunks[-1].nbytes
        return [np.concatenate(chunks) for chunks in field_chunks]


@dataclass(frozen=True)
class Route:
    """A shuffle plan that routes records to `n_shards` shards while avoiding small messages.

    Above `MAX_DIRECT_SHARDS`, messages go through intermediate shards (depots), each of which
    repacks them for a range of destination shards. This limits the fan-out of both stages to about
    the square root of the shard count.
    """

    n_shards: int
    shards_per_depot: int

    @classmethod
    def to(cls, n_shards: int) -> "Route":
        """Choose the cheaper of a direct or two-stage shuffle for `n_shards`."""
        return cls(
            n_shards, math.isqrt(n_shards) if n_shards > MAX_DIRECT_SHARDS else 1
        )

    def pack(
        self, record_type: Parcel, hashes: np.ndarray, *fields: np.ndarray
    ) -> pa.RecordBatch:
        """Hash-partition records into messages for the first shuffle stage."""
        shards = hashes % np.uint64(self.n_shards)
        if self.shards_per_depot == 1:
            return record_type.pack(shards, *fields)
        return record_type.addressed.pack(
            shards // self.shards_per_depot, shards, *fields
        )

    def forward(self, packed: DataFrame, *record_types: Parcel) -> DataFrame:
        """Apply the intermediate shuffle, if any, to prepare the output of `pack` for `deliver`."""
        if self.shards_per_depot == 1:
            return packed

        def repack(batches: Batches) -> Batches:
            for batch in batches:
                for record_type in record_types:
                    yield record_type.pack(*record_type.addressed.unpack([batch]))

        n_partitions = get_shuffle_partitions(packed.sparkSession)
        n_salts = math.ceil(n_partitions * self.shards_per_depot / self.n_shards)
        # Salt by source partition ID, which is stable even if a retried task packs differently.
        salted_shard = col("shard") * n_salts + spark_partition_id() % n_salts
        return deliver(packed.withColumn("shard", salted_shard), repack)


def deliver(
    parcels: DataFrame,
    process_shard: Callable[[Batches], Batches],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages and call `process_shard` once per shard, sequentially within each task."""

    def process_partition(batches: Batches) -> Batches:
        slices = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(_borders(batch["shard"].to_numpy()))
        )
        for _, shard_batches in groupby(slices, shard_of):
            yield from process_shard(shard_batches)

    n_partitions = get_shuffle_partitions(parcels.sparkSession)
    shuffled_df = parcels.repartitionById(n_partitions, col("shard") % n_partitions)
    return shuffled_df.sortWithinPartitions("shard", "kind").mapInArrow(
        process_partition, schema
    )


def shard_of(parcels: pa.RecordBatch) -> int:
    """Return the shard ID of a single-shard batch of messages."""
    return parcels["shard"][0].as_py()


def _borders(shards: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
