"""Test that packed tables are routed losslessly, with bounded fan-out for any shard count."""

import numpy as np
import pytest

from martwright.llm import shards
from martwright.llm.arrays import mix64, unpack
from martwright.llm.shards import FAN_OUT, PARTS_SCHEMA, ShardRouter


@pytest.mark.parametrize("count", [1, FAN_OUT, FAN_OUT + 1, 12_000_000, FAN_OUT**2 + 1])
def test_send_emits_at_most_fan_out_parts(count):
    table = np.arange(100_000)[None]
    assert (
        ShardRouter(count, 1).send(mix64(table[0]) % np.uint64(count), table).num_rows
        <= FAN_OUT
    )


def test_multi_hop_routing_delivers_each_entry_to_its_shard_once(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_OUT", 2)
    router = ShardRouter(7, 2)
    values = range(2**62, 2**62 + 500)

    def route_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield router.send((ids % 7).astype(np.uint64), np.array([ids, -ids]))

    parts_df = spark.range(values.start, values.stop, numPartitions=3).mapInArrow(
        route_batches, PARTS_SCHEMA
    )
    delivered_entries = [
        (*entry, row.shard)
        for row in router.deliver(parts_df).collect()
        for entry in unpack(row.packed, 2).T.tolist()
    ]
    assert sorted(delivered_entries) == [(value, -value, value % 7) for value in values]
