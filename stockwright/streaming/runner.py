"""Helpers for running streaming queries that maintain tables in a store.

Spark replays a micro-batch if the job stopped before committing it. All batch writers in this
package are idempotent, which gives end-to-end exactly-once semantics.
No job uses a watermark: accounting entries can arrive months late and must never be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockwright.operators.frames import create_local_df
from stockwright.sinks.store import Store

# Entry numbers increase over time, so new entries affect only a few block partitions.
ENTRY_BLOCK_SIZE = 1_000_000
ENTRY_BLOCKS = 65_536

BatchWriter = Callable[[Store, DataFrame, int], None]


def entry_block_expr(entry_no: str) -> str:
    """Return a SQL expression that maps an entry number to its block partition."""
    return f"int(pmod({entry_no} DIV {ENTRY_BLOCK_SIZE}, {ENTRY_BLOCKS}))"


def start(
    name: str,
    stream: DataFrame,
    store: Store,
    write_batch: BatchWriter,
    every: str | None = None,
    cached: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch, resuming from the store's checkpoint.

    ``every`` is the trigger interval, such as "1 minute". If omitted, the query processes all
    available data and stops. Set ``cached`` for batches that are expensive to compute and read more
    than once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.persist() if cached else batch_df
        try:
            write_batch(Store(batch_df.sparkSession, str(store.root)), df, batch_id)
        finally:
            df.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=str(store.root / "_checkpoints" / name))


def read_result(store: Store, table: str, schema: str, *partition_by: str) -> DataFrame:
    """Read a stream's output table with ``schema``. The result is empty before the first batch."""
    if not store.has(table):
        return create_local_df(store.spark, [], schema)
    return store.read_partitioned(table, StructType.fromDDL(schema), *partition_by)
