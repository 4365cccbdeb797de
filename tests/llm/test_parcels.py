"""Tests for routing packed records to shards, directly or through intermediate partitions."""

import numpy as np
import pyarrow as pa
import pytest

from obralens.llm.parcels import MESSAGE_SCHEMA, Parcel, Route, deliver, shard_of
from obralens.llm.words import mix64
from tests.support import collect_sorted_tuples

NUMBER = Parcel(0, ("u8",))
NEGATED = Parcel(1, ("i8",))


@pytest.mark.parametrize("route", [Route.to(11), Route(11, 3), Route.to(50_000)])
def test_each_record_is_routed_to_its_shard_exactly_once(spark, route):
    def pack_batches(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy()
            yield route.pack(NUMBER, numbers.view(np.uint64), numbers)
            yield route.pack(NEGATED, numbers.view(np.uint64), -numbers)

    def unpack_batches(batches):
        for batch in batches:
            for message_type in (NUMBER, NEGATED):
                numbers = message_type.unpack([batch])[0].astype(np.int64)
                yield pa.record_batch(
                    {"n": numbers, "at": np.full_like(numbers, shard_of(batch))}
                )

    messages_df = spark.range(1, 2_000, numPartitions=4).mapInArrow(
        pack_batches, MESSAGE_SCHEMA
    )
    result = deliver(
        route.forward(messages_df, NUMBER, NEGATED),
        unpack_batches,
        "n bigint, at bigint",
    )
    assert collect_sorted_tuples(result) == [
        (n, abs(n) % route.n_shards) for n in range(-1_999, 2_000) if n
    ]


def test_two_hop_routing_keeps_records_batched_with_millions_of_shards():
    hashes = mix64(np.arange(400_000, dtype=np.uint64))
    assert (
        len(Route(4_000_000, 1).pack(NUMBER, hashes[:10_000], hashes[:10_000])) > 9_900
    )
    assert len(Route.to(4_000_000).pack(NUMBER, hashes, hashes)) == 2_000
