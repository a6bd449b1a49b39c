"""Tests that row-numbering operators stay correct when task retries change the row order."""

import pytest
from pyspark import TaskContext

from fitloom.llm.packing import pack_pieces
from fitloom.llm.sharding import shuffle_into_shards


@pytest.fixture
def unsteady(spark):
    """Return a DataFrame whose tasks emit all rows, fail once, then reverse each batch on retry."""

    def fail_first_attempt(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        yield from (batch[::-1] if is_retry else batch for batch in batches)
        if not is_retry:
            raise OSError("a made-up executor failure")

    df = spark.range(0, 600, 1, 3).selectExpr("id", "1 + id % 9 AS length")
    return df.mapInArrow(fail_first_attempt, df.schema)


def test_sharding_assigns_each_row_a_unique_slot_after_retry(unsteady):
    sharded = shuffle_into_shards(unsteady, 2).toPandas()
    assert (
        sorted(sharded.id)
        == sorted(sharded.shard * 300 + sharded.slot)
        == list(range(600))
    )


def test_packing_places_each_piece_exactly_once_after_retry(unsteady):
    packed = pack_pieces(unsteady, 16).toPandas().sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert sorted(packed.id) == list(range(600))
    assert (
        end_offsets == packed.offset + packed.length
    ).all() and end_offsets.max() == 16
