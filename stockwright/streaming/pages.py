"""Streams that incrementally update the item ledger and backlog tables from API pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockwright.backlog.lines import PullRecords, build_api_lines, parse_pull_records
from stockwright.backlog.table import (
    AMOUNT_IN_CENTS,
    BACKLOG_SCHEMA,
    BACKLOG_TABLE,
    replace_sources,
)
from stockwright.extracts.api_feeds import parse_ledger_records, unreadable_pages
from stockwright.functions.sql import is_in, total
from stockwright.operators.frames import (
    with_columns,
    iter_batches,
    create_local_df,
    aggregate_by,
)
from stockwright.operators.joins import semi_join
from stockwright.session import run_concurrently
from stockwright.sinks.store import Store
from stockwright.sources.api_pages import (
    PULL_KEY,
    PULL_SCHEMA,
    RECORD_ORDER,
    get_latest_readable_pulls,
    parse_pages,
    get_record_type,
)
from stockwright.streaming.runner import entry_block_expr, read_result, start

LEDGER_TABLE = "api_ledger"
LEDGER_KEY = ("source_system", "entry_no")
LEDGER_SCHEMA = """source_system STRING, entry_no BIGINT, posting_date DATE, entry_type STRING,
    document_no STRING, item_no STRING, location_code STRING, source_no STRING, quantity DOUBLE,
    remaining_quantity DOUBLE"""
PAGE_QUARANTINE_TABLE = "ledger_page_quarantine"
RECORD_QUARANTINE_TABLE = "ledger_record_quarantine"

PULL_STATUS_TABLE = "backlog_pulls"
RECORD_TABLES = tuple(f"pulled_{name}" for name in PullRecords._fields)
BACKLOG_ENDPOINTS = (
    "sales_lines",
    "sales_orders",
    "purchase_lines",
    "assembly_orders",
    "production_orders",
)


def write_ledger(store: Store, parsed: DataFrame, batch_id: int) -> None:
    """Upsert valid ledger entries and quarantine unreadable pages and invalid records.

    Entries retain their page and position, so a late-arriving older page cannot overwrite newer data.
    """
    records = parse_ledger_records(parsed)
    entries = with_columns(
        records.filter("reason IS NULL"), block=entry_block_expr("entry_no")
    ).drop("reason")
    invalid_records = records.filter("reason IS NOT NULL").distinct()

    def quarantine(table: str, df: DataFrame) -> None:
        store.replace_partitions(
            table, with_columns(df, batch_id=f"{batch_id}L"), "batch_id"
        )

    run_concurrently(
        store.spark,
        [
            lambda: store.upsert(
                LEDGER_TABLE, entries, LEDGER_KEY, RECORD_ORDER, "block"
            ),
            lambda: quarantine(PAGE_QUARANTINE_TABLE, unreadable_pages(parsed)),
            lambda: quarantine(RECORD_QUARANTINE_TABLE, invalid_records),
        ],
    )


def watch_ledger_pages(
    pages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains a deduplicated ledger, using the latest pull of each entry."""
    parsed = parse_pages(
        pages.filter("endpoint = 'item_ledger'"), get_record_type("item_ledger")
    )
    return start(LEDGER_TABLE, parsed, store, write_ledger, every, cached=True)


def read_ledger(store: Store) -> DataFrame:
    return read_result(store, LEDGER_TABLE, LEDGER_SCHEMA)


def write_backlog(store: Store, pages: DataFrame, batch_id: int) -> None:
    """Append the batch's records and rebuild the backlog for the affected sources.

    Each page is parsed only in the batch it arrives in. A small status table tracks which pulls are
    fully readable. A source is skipped if all its pages in the batch predate its current pull;
    otherwise, only that pull's records are read. Replaying a batch is safe because it only appends
    duplicate records, which are deduplicated downstream.
    """
    spark = store.spark
    batch_records = parse_pull_records(pages)
    sales_pages = parse_pages(pages.filter("endpoint = 'sales_lines'"))
    status = aggregate_by(
        sales_pages,
        PULL_KEY,
        is_broken="bool_or(records IS NULL)",
        year="year(pull_date)",
    )
    appends = (
        partial(store.append, *args, ["pull_date"])
        for args in zip(RECORD_TABLES, batch_records)
    )
    status, *_ = run_concurrently(
        spark,
        [
            partial(
                store.upsert, PULL_STATUS_TABLE, status, PULL_KEY, ["is_broken"], "year"
            ),
            *appends,
        ],
    )
    current_pulls = get_latest_readable_pulls(
        with_columns(status, readable="NOT is_broken")
    )
    latest_batch_dates = aggregate_by(pages, ["source_system"], newest="max(pull_date)")
    batch_sources = latest_batch_dates.join(current_pulls, "source_system", "left")
    affected_pulls = batch_sources.filter(
        "pull_date IS NULL OR newest >= pull_date"
    ).select(*PULL_KEY)
    for pulls in filter(None, iter_batches(affected_pulls)):
        pull_dates, pull_keys = {pull.pull_date for pull in pulls}, create_local_df(
            spark, pulls, PULL_SCHEMA
        )
        records = (
            semi_join(
                store.read_values(table, df.schema, "pull_date", pull_dates), pull_keys
            )
            for table, df in zip(RECORD_TABLES, batch_records)
        )
        replace_sources(
            store,
            build_api_lines(PullRecords(*records)),
            [pull.source_system for pull in pulls],
        )


def watch_backlog(
    pages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that replaces each source's backlog lines with its latest fully readable pull."""
    backlog_pages = pages.filter(is_in("endpoint", BACKLOG_ENDPOINTS))
    return start(PULL_STATUS_TABLE, backlog_pages, store, write_backlog, every)


def read_backlog(store: Store) -> DataFrame:
    return read_result(store, BACKLOG_TABLE, BACKLOG_SCHEMA, "source_system")


def summarize_backlog(backlog: DataFrame) -> DataFrame:
    """Aggregate line counts, header matches and outstanding amount by source, status and pull date."""
    return aggregate_by(
        backlog,
        ["source_system", "status", "pull_date"],
        line_count="count(*)",
        lines_with_salesperson="count_if(salesperson != '')",
        outstanding_amount=total(AMOUNT_IN_CENTS),
    )
