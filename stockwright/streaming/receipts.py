"""Incremental matching of purchase receipts to their invoice postings.

A stream-stream join would not emit an unmatched receipt until its 60-day window closed, and would
drop data behind the watermark. This table exists to report open receipts, so both sides are stored
instead, partitioned by receipt number block, and each batch rematches the receipts it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockwright.functions import erp
from stockwright.functions.sql import amount
from stockwright.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.operators.joins import semi_join, lookup_join
from stockwright.sinks.store import Store
from stockwright.streaming.runner import entry_block_expr, read_result, start

INVOICE_WINDOW_DAYS = 60

POSTINGS_TABLE = "receipt_postings"
MATCH_TABLE = "receipt_matches"
MATCH_SCHEMA = """company STRING, entry_no BIGINT, item_no STRING, source_no STRING,
    created_at TIMESTAMP_NTZ, quantity DECIMAL(15, 2), invoiced_qty DECIMAL(25, 2),
    invoiced_cost DECIMAL(25, 2), first_invoiced_at TIMESTAMP_NTZ,
    qty_not_invoiced DECIMAL(25, 2)"""

_RECEIPT_KEY = ["company", "entry_no"]


def build_postings(item_ledger: DataFrame, value_entries: DataFrame) -> DataFrame:
    """Union receipts and invoice postings (batch or streaming), keyed by receipt entry number."""
    receipts = project(
        item_ledger.filter(f"{erp.IS_PURCHASE} AND quantity > 0"),
        """company, entry_no, true AS is_receipt, entry_no AS posting_no, created_at, quantity, item_no,
        source_no""",
    )
    invoices = project(
        value_entries.filter(
            "invoiced_quantity > 0 AND item_ledger_entry_no IS NOT NULL"
        ),
        """company, item_ledger_entry_no AS entry_no, false AS is_receipt, entry_no AS posting_no,
        created_at, invoiced_quantity AS quantity, cost_amount_actual AS cost""",
    )
    return with_columns(
        union_by_name([receipts, invoices]), block=entry_block_expr("entry_no")
    )


def match_invoices(postings: DataFrame) -> DataFrame:
    """Join each receipt to the totals invoiced for it within the invoice window."""
    receipts = postings.filter("is_receipt")
    invoices = lookup_join(
        postings.filter("NOT is_receipt"),
        project(receipts, "company, entry_no, created_at AS received_at"),
        _RECEIPT_KEY,
        "inner",
    )
    deadline = f"received_at + INTERVAL {INVOICE_WINDOW_DAYS} DAYS"
    invoice_totals = aggregate_by(
        invoices.filter(f"created_at BETWEEN received_at AND {deadline}"),
        _RECEIPT_KEY,
        invoiced="sum(quantity)",
        charged="sum(cost)",
        first_invoiced_at="min(created_at)",
    )
    return project(
        receipts.join(invoice_totals, _RECEIPT_KEY, "left"),
        f"""company, entry_no, item_no, source_no, created_at, quantity,
        {amount("coalesce(invoiced, 0)")} AS invoiced_qty,
        {amount("coalesce(charged, 0)")} AS invoiced_cost, first_invoiced_at,
        {amount("quantity - coalesce(invoiced, 0)")} AS qty_not_invoiced, block""",
    )


def write_matches(store: Store, arrived: DataFrame, batch_id: int) -> None:
    """Store the batch's postings and recompute matches for the affected receipts.

    Both tables are upserted by key, so the write is idempotent and files do not accumulate.
    """
    postings = store.upsert(
        POSTINGS_TABLE,
        arrived,
        [*_RECEIPT_KEY, "is_receipt", "posting_no"],
        [],
        "block",
    )
    block_postings = semi_join(postings, arrived.select("block").distinct())
    affected_postings = lookup_join(
        block_postings,
        arrived.select(*_RECEIPT_KEY).distinct(),
        _RECEIPT_KEY,
        "left_semi",
    )
    store.upsert(
        MATCH_TABLE, match_invoices(affected_postings), _RECEIPT_KEY, [], "block"
    )


def watch_receipts(
    item_ledger: DataFrame,
    value_entries: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that tracks invoiced and uninvoiced quantities per receipt, in any arrival order."""
    postings = build_postings(item_ledger, value_entries)
    return start(MATCH_TABLE, postings, store, write_matches, every, cached=True)


def read_matches(store: Store) -> DataFrame:
    return read_result(store, MATCH_TABLE, MATCH_SCHEMA)
