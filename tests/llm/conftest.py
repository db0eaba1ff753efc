import pytest
from pyspark.sql import SparkSession

from tallyseq.llm.corpus import CHUNK_BYTES
from tallyseq.llm.exchange import FAN_OUT
from tallyseq.llm.hash_arrays import MAX_MAPPED_BYTES


@pytest.fixture(scope="session")
def cramped_spark(cramped_spark: SparkSession) -> SparkSession:
    """Extend the base fixture to force many chunks and blocks, multi-stage shuffles and shuffle-based lookups."""
    cramped_spark.conf.set(CHUNK_BYTES, 4000)
    cramped_spark.conf.set(FAN_OUT, 4)
    cramped_spark.conf.set(MAX_MAPPED_BYTES, 0)
    return cramped_spark
