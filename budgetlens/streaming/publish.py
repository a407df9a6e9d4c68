"""Publish landed API responses continuously with Structured Streaming.

New response files in the landing location are picked up as they arrive;
each is split into messages with the same stateless split as the batch job.
The file sink and the checkpoint together make every response contribute
exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from budgetlens.sources.responses import split_responses

RESPONSE_SCHEMA = (
    "response_id long, fetched_at timestamp, source_path string, http_status int, body string"
)


def start_publish_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet response files at ``landing`` into the message folder.

    ``landing`` is a folder or a glob of Parquet files (e.g. ``/in/{api_responses}.parquet``).

    ``available_now`` processes what has landed, in batches of at most
    ``files_per_trigger`` files, then stops; otherwise the query keeps
    running and picks up new files.  Restarting with the same
    ``checkpoint_dir`` resumes after the last committed batch.
    """
    source = (
        spark.readStream.schema(RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )
    messages = split_responses(source).withColumnRenamed("msg_key", "key")
    writer = (
        messages.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out_dir)


def run_publish_stream(spark: SparkSession, landing: str, out_dir: str, checkpoint_dir: str,
                       files_per_trigger: int = 100) -> None:
    """Process everything landed so far and wait for the stream to finish."""
    query = start_publish_stream(spark, landing, out_dir, checkpoint_dir, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
