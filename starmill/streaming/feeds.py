"""Shared feed helpers for reading an inbox and applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill import files
from starmill.mart.store import Draft, Mart
from starmill.scratch import scratch_scope
from starmill.sources.schemas import INPUT_TABLES

# A backlog is processed in micro-batches of at most this size, each published separately.
BYTES_PER_BATCH = 256 * 2**30


def read_inbox(spark: SparkSession, table: str, inbox: str) -> DataFrame:
    """Stream an input table from the Parquet files arriving in ``inbox`` or its subdirectories."""
    return (
        spark.readStream.schema(INPUT_TABLES[table])
        .options(recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH)
        .parquet(inbox)
    )


def start_feed(
    mart: Mart,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Draft, DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(draft, batch_df, batch_id)`` for each micro-batch and publish the draft.

    The checkpoint is stored in the mart, and each release records the last batch it includes, so a
    restart neither loses nor duplicates data. Feed state is also stored in mart tables. Rows can be
    arbitrarily late, so Spark's state store could never evict anything, and using it would disable
    adaptive query execution, which splits skewed partitions.
    """
    checkpoint = mart.path("checkpoints", name)
    if name in mart.latest().batches and not files.exists(mart.spark, checkpoint):
        # Batch ids would restart from 0, so new rows would be skipped as already applied.
        raise FileNotFoundError(f"The feed {name} has lost its checkpoint {checkpoint}")

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        mart.apply_once(
            name, batch_id, lambda draft: write_batch(draft, batch_df, batch_id)
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
