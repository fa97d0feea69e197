"""Entry points that run streaming jobs over all available data in a directory of input tables.

Each job returns the table it maintains. Rerunning with the same ``output`` resumes from the
checkpoint and processes only new files.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockwright.sinks.scratch import resolve_output_store
from stockwright.sinks.store import Store
from stockwright.sources.tables import stream_table
from stockwright.streaming import import_audit, pages, receipts, totals


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's input tables and the functions that start it and read its output."""

    inputs: tuple[str, ...]
    watch: Callable[..., StreamingQuery]
    read: Callable[[Store], DataFrame]

    def start(
        self,
        data_dir: str,
        store: Store,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the stream. Set ``files_per_batch`` to split a large file backlog into micro-batches."""
        streams = (
            stream_table(store.spark, data_dir, name, files_per_batch)
            for name in self.inputs
        )
        return self.watch(*streams, store, every)

    def catch_up(self, data_dir: str, store: Store) -> DataFrame:
        self.start(data_dir, store).awaitTermination()
        return self.read(store)


STREAMS = {
    "ledger": StreamJob(("api_pages",), pages.watch_ledger_pages, pages.read_ledger),
    "exports": StreamJob(
        ("export_rows",), import_audit.watch_exports, import_audit.read_audit
    ),
    "stock": StreamJob(("item_ledger",), totals.watch_stock, totals.BALANCES.read),
    "spend": StreamJob(("value_entries",), totals.watch_spend, totals.SPEND.read),
    "backlog": StreamJob(("api_pages",), pages.watch_backlog, pages.read_backlog),
    "receipts": StreamJob(
        ("item_ledger", "value_entries"), receipts.watch_receipts, receipts.read_matches
    ),
}


def ledger_page_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return ledger entries from API pages, deduplicated across overlapping and redelivered pulls."""
    return STREAMS["ledger"].catch_up(data_dir, resolve_output_store(spark, output))


def export_folder_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the read, accepted and rejected row counts for each loadable export received."""
    return STREAMS["exports"].catch_up(data_dir, resolve_output_store(spark, output))


def stock_on_hand_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return non-zero stock balances and their last posting dates, computed incrementally."""
    return STREAMS["stock"].catch_up(data_dir, resolve_output_store(spark, output))


def vendor_spend_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return monthly vendor spend, with closed months restated for back-dated postings."""
    return STREAMS["spend"].catch_up(data_dir, resolve_output_store(spark, output))


def backlog_source_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available pages and summarize the backlog by source and status."""
    backlog = STREAMS["backlog"].catch_up(data_dir, resolve_output_store(spark, output))
    return pages.summarize_backlog(backlog)


def receipt_invoice_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each purchase receipt with the quantities invoiced and not invoiced within 60 days."""
    return STREAMS["receipts"].catch_up(data_dir, resolve_output_store(spark, output))
