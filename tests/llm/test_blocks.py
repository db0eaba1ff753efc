"""Test that blocks return the same rows on every pass, regardless of the storage backend."""

import pyarrow as pa
import pytest

from tallyseq.llm import blocks
from tallyseq.llm.blocks import Blocks
from tallyseq.llm.exchange import group_by_partition_id
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("scheme", ["file:", "unknown://"])
def test_results_are_routed_back_to_source_block(
    cramped_spark, monkeypatch, tmp_path, scheme
):
    def tag_with_block_id(block_id, rows):
        return rows.select(["doc_id"]).append_column(
            "home", pa.array([block_id] * len(rows))
        )

    def check_doc_ids(_block_id, rows, results):
        assert sorted(results["doc_id"].to_pylist()) == rows["doc_id"].to_pylist()
        return rows

    monkeypatch.setattr(
        blocks, "scratch_folder", lambda spark, prefix: f"{scheme}{tmp_path}/{prefix}"
    )
    docs_df = cramped_spark.range(100).selectExpr(
        "id AS doc_id", "repeat(string(id), 100) AS text"
    )
    doc_blocks = Blocks(docs_df)
    results = group_by_partition_id(
        doc_blocks.apply(tag_with_block_id, "doc_id long, home long"),
        "home",
        doc_blocks.count,
    )

    assert collect_sorted_rows(
        doc_blocks.meet(results, check_doc_ids, "doc_id long, text string")
    ) == collect_sorted_rows(docs_df)
    assert doc_blocks.count > 4
    assert len(list(tmp_path.glob("blocks/*"))) == (
        doc_blocks.count if scheme == "file:" else 0
    )
