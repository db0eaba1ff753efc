"""Streaming ingestion of downloaded series files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyseq.plans.ingestion import append_new_files
from tallyseq.sources import schemas
from tallyseq.sources.schemas import conform_to_schema
from tallyseq.sources.store import TableStore
from tallyseq.streaming.sink import write_stream_to_store


def ingest_files(
    files_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of (file_name, file_bytes) rows into the tables written by ``plans.ingestion.ingest_archives``."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        append_new_files(store, batch_df, batch_df.select("file_name"))

    return write_stream_to_store(
        conform_to_schema(files_df, schemas.FILES, "the downloaded files"),
        folder,
        process_batch,
        trigger_interval,
    )
