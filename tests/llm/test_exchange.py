import numpy as np
import pyarrow as pa
import pytest

from tallyseq.llm.blocks import Blocks
from tallyseq.llm.corpus import document_texts
from tallyseq.llm.exchange import Exchange, Field
from tallyseq.llm.hash_arrays import HashArrays
from tests.llm.made_up import documents
from tests.support import collect_sorted_rows


def test_delivers_each_record_to_its_bucket_exactly_once(either_spark):
    rng = np.random.default_rng(0)
    buckets = rng.integers(0, 37, 500)
    values = rng.integers(0, 2**24, 500)
    exchange = Exchange(either_spark, 37, Field(3, ascending=True), Field(1))
    packed_tables = [
        exchange.pack(sender, buckets[sender::5], values[sender::5], buckets[sender::5])
        for sender in range(5)
    ]

    def unpack_bucket(table: pa.Table) -> pa.Table:
        unpacked_values, target_buckets = (
            column.astype(np.int64) for column in exchange.unpack(table)
        )
        return pa.table(
            {
                "route": [table["route"][0].as_py()] * len(unpacked_values),
                "addressed": target_buckets,
                "value": unpacked_values,
            }
        )

    grouped = exchange.deliver(
        either_spark.createDataFrame(pa.concat_tables(packed_tables))
    )
    result = grouped.applyInArrow(
        unpack_bucket, "route long, addressed long, value long"
    )
    assert collect_sorted_rows(result) == sorted(
        zip(buckets.tolist(), buckets.tolist(), values.tolist())
    )


def test_duplicate_rows_are_distributed_across_size_limited_blocks(cramped_spark):
    blocks = Blocks(document_texts(documents(cramped_spark, [(1, "x" * 984)] * 100)))
    sizes = collect_sorted_rows(
        blocks.apply(
            lambda block_id, table: pa.table({"number": [block_id], "n": [len(table)]}),
            "number long, n long",
        )
    )
    assert [block_id for block_id, _ in sizes] == list(range(blocks.count))
    assert max(n for _, n in sizes) == 4 and sum(n for _, n in sizes) == 100


@pytest.mark.parametrize("stored_bits", [32, 64])
def test_hash_arrays_return_stored_rows_and_zeros_for_missing_keys(
    tmp_path, stored_bits
):
    rng = np.random.default_rng(1)
    table = HashArrays(str(tmp_path), 3, 2, stored_bits)
    hashes = np.unique(
        np.append(
            rng.integers(0, 2**64, 20_000, np.uint64),
            np.array([0, 2**64 - 1], np.uint64),
        )
    )
    rows = np.column_stack(
        [rng.zipf(1.3, len(hashes)) % 2**40, rng.integers(0, 3, len(hashes))]
    ).astype(np.uint64)
    for shard in range(3):
        table.write(
            shard,
            hashes[table.shard_of(hashes) == shard],
            list(rows[table.shard_of(hashes) == shard].T),
        )
    assert (table.find(hashes[::-1]) == rows[::-1]).all()
    assert not table.find(rng.integers(0, 2**64, 20_000, np.uint64)).any()
    assert sum(table.distinct_rows(shard)[1].sum() for shard in range(3)) == len(hashes)
