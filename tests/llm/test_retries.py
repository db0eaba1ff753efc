"""Tests that task retries do not change the output of operators that exchange addresses or write files in tasks."""

import pytest
from pyspark import TaskContext

from tallyseq.llm import language_model
from tallyseq.llm.exchange import Exchange
from tallyseq.llm.substring_dedup import remove_repeated_windows
from tallyseq.llm.suffix_dedup import remove_repeated_bytes
from tallyseq.sources.scratch import scratch_folder
from tests.llm.made_up import documents, make_edge_case_documents
from tests.support import collect_sorted_rows


def trained_scores(docs_df):
    return language_model.score(
        docs_df,
        language_model.train(docs_df, scratch_folder(docs_df.sparkSession, "model")),
    )


@pytest.mark.parametrize(
    "operator", [remove_repeated_windows, remove_repeated_bytes, trained_scores]
)
def test_output_is_unchanged_when_each_sender_task_fails_once(
    spark, monkeypatch, tmp_path, operator
):
    docs_df = documents(spark, make_edge_case_documents()).repartition(3)
    original_pack = Exchange.pack
    expected = collect_sorted_rows(operator(docs_df))
    failure_marker = tmp_path / "failed"

    def failing_pack(*args):
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("executor lost")
        return original_pack(*args)

    monkeypatch.setattr(Exchange, "pack", failing_pack)
    assert (
        collect_sorted_rows(operator(docs_df)) == expected and failure_marker.exists()
    )
