"""Export the ERP's tables as dated CSV feeds, one export per feed and company."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockwright.config import COMPANIES, LEDGER_YEARS
from stockwright.extracts import ledgers, masters
from stockwright.extracts import purchase_documents as documents
from stockwright.extracts.csv_layouts import ERP_COLUMNS, layout
from stockwright.functions.sql import choose
from stockwright.operators.frames import with_columns, create_local_df, project
from stockwright.session import run_concurrently
from stockwright.sinks.csv_exports import (
    build_csv_projection,
    count_records,
    write_exports,
)
from stockwright.sinks.files import SharedPath
from stockwright.sources.erp import ErpSource
from stockwright.sources.tables import PURCHASE_DOCUMENTS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _ExportScope:
    """The companies and date range covered by one ERP extraction."""

    source: ErpSource
    companies: Sequence[str]
    as_of: date
    years: int
    live: str

    def table(self, name: str) -> DataFrame:
        return self.source.table(name, self.companies)

    def entries(self, name: str) -> DataFrame:
        return ledgers.recent_entries(
            self.table(name), self.as_of, self.years, self.live
        )

    def cards(self, kind: str) -> DataFrame:
        return masters.get_active_address_cards(self.table("address_cards")).filter(
            f"kind = '{kind}'"
        )

    def documents(
        self, view: Callable[[DataFrame, DataFrame, date], DataFrame]
    ) -> DataFrame:
        return view(*map(self.table, PURCHASE_DOCUMENTS), self.as_of)


_VIEWS: dict[str, Callable[[_ExportScope], DataFrame]] = {
    "Items": lambda scope: masters.get_active_items(scope.table("item_master")),
    "ILE": lambda scope: ledgers.labelled(scope.entries("item_ledger")),
    "ValueEntry": lambda scope: scope.entries("value_entries"),
    "PO": lambda scope: scope.documents(documents.open_order_lines),
    "VendorLedger": lambda scope: ledgers.vendor_invoices(
        scope.table("vendor_ledger"), scope.as_of
    ),
    "QoH": lambda scope: ledgers.stock_on_hand(scope.table("item_ledger")),
    "Locations": lambda scope: scope.cards("location"),
    "Customers": lambda scope: scope.cards("customer"),
    "Vendors": lambda scope: scope.cards("vendor"),
    "ItemVendor": lambda scope: masters.vendor_catalog(
        scope.table("item_master"), scope.table("address_cards")
    ),
    "ReturnReceipts": lambda scope: scope.documents(documents.returned_lines),
    "ObservedLT": lambda scope: scope.documents(documents.observed_lead_times),
    "SalesLines": lambda scope: ledgers.net_shipments(
        scope.table("shipment_lines"), scope.as_of
    ),
}
ERP_FEEDS = tuple(_VIEWS)

# Master data is sorted by key. Ledgers and documents keep the ERP's order to avoid a sort.
_SORT_KEYS = {
    "Items": ("item_no",),
    "QoH": ("item_no", "location_code"),
    "ItemVendor": ("item_no", "vendor_no"),
    **dict.fromkeys(("Locations", "Customers", "Vendors"), ("code",)),
}


class ExportOutcome(NamedTuple):
    """The result of one requested export. ``error`` is None if it was published."""

    company: str
    feed: str
    file_name: str
    error: str | None


def export_feeds(
    source: ErpSource,
    folder: str,
    as_of: date,
    feeds: Sequence[str] = ERP_FEEDS,
    companies: Sequence[str] = COMPANIES.all,
    years: int = LEDGER_YEARS,
    live: str = COMPANIES.live,
) -> list[ExportOutcome]:
    """Write FEED_COMPANY_YYYYMMDD.csv for each feed and company, overwriting any export of that date.

    A failed export is logged and returned with its error; all others are still written.
    """
    if unknown := [feed for feed in feeds if feed not in _VIEWS]:
        raise ValueError(f"Unknown feeds {unknown}; known: {', '.join(ERP_FEEDS)}")
    target = SharedPath(source.spark, str(folder))

    def export_feed(feed: str) -> list[ExportOutcome]:
        files = {
            company: f"{feed}_{company}_{as_of:%Y%m%d}.csv" for company in companies
        }
        sort_columns = {f"by_{key}": key for key in _SORT_KEYS.get(feed, ())}

        def build_rows(file_names: Sequence[str]) -> DataFrame:
            scope = _ExportScope(
                source, [c for c in files if files[c] in file_names], as_of, years, live
            )
            feed_df = _VIEWS[feed](scope)
            fields = build_csv_projection(
                layout(feed, feed_df.columns, ERP_COLUMNS.get(feed, {}))
            )
            export_df = with_columns(
                feed_df, file_name=choose("company", files), **sort_columns
            )
            return export_df.selectExpr(*fields, "file_name", *sort_columns)

        errors = write_exports(
            target, list(files.values()), build_rows, list(sort_columns)
        )
        return [
            ExportOutcome(c, feed, name, errors.get(name)) for c, name in files.items()
        ]

    by_feed = run_concurrently(
        source.spark, [partial(export_feed, feed) for feed in dict.fromkeys(feeds)]
    )
    outcomes = [outcome for feed_outcomes in by_feed for outcome in feed_outcomes]
    log.info(
        "Published %d of %d exports", sum(not o.error for o in outcomes), len(outcomes)
    )
    return outcomes


def export_report(folder: SharedPath, outcomes: Sequence[ExportOutcome]) -> DataFrame:
    """Report the row count read back from each export, or null if the export failed."""
    schema = "company STRING, feed STRING, file_name STRING, error STRING"
    counts = count_records(folder, [o.file_name for o in outcomes if not o.error])
    return project(
        create_local_df(folder.spark, outcomes, schema).join(
            counts, "file_name", "left"
        ),
        "company, feed, file_name, if(error IS NULL, coalesce(row_count, 0), NULL) AS row_count",
    )
