"""Enrich loaded tables with data from other tables."""

import logging

from pyspark.sql import DataFrame

from stockwright.functions.sql import decimal_sum
from stockwright.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.operators.joins import lookup_join
from stockwright.sinks.store import Store

log = logging.getLogger(__name__)


def aggregate_item_balances(stock_df: DataFrame) -> DataFrame:
    """Return each item's last balance in export order and its total across locations."""
    return aggregate_by(
        stock_df,
        ["item_no"],
        last_balance="max_by(qty_on_hand, row_no)",
        total_qty_on_hand=decimal_sum("qty_on_hand"),
    )


def update_qty_on_hand(items_df: DataFrame, stock_df: DataFrame) -> DataFrame:
    """Update ``qty_on_hand`` for items that have stock rows, without inserting new items.

    ``qty_on_hand`` is the last balance in the export, which is what item cards have always shown.
    ``total_qty_on_hand`` holds the sum across all locations.
    """
    updated_df = with_columns(
        items_df.join(aggregate_item_balances(stock_df), "item_no", "left"),
        qty_on_hand="coalesce(last_balance, qty_on_hand)",
        total_qty_on_hand="coalesce(total_qty_on_hand, qty_on_hand)",
    )
    return updated_df.drop("last_balance")


def build_location_master(
    ledger_df: DataFrame, origin: str, master_df: DataFrame | None = None
) -> DataFrame:
    """Return the location master records, plus a row with a null name per ledger-only location."""
    ledger_locations_df = with_columns(
        ledger_df.select("location_code").distinct(), location_name="string(NULL)"
    )
    locations_df = union_by_name(
        [ledger_locations_df] if master_df is None else [ledger_locations_df, master_df]
    )
    return aggregate_by(
        locations_df.filter("location_code != ''"),
        ["location_code"],
        location_name="max(location_name)",
        is_active="true",
        origin=f"if(count(location_name) > 0, 'master', '{origin}')",
    )


def enrich_lead_times(lead_times_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Cast actual lead times to whole days and fill missing locations from the ledger.

    Posting a receipt creates purchase entries under the receipt number, and these carry a location.
    """
    receipt_locations_df = aggregate_by(
        ledger_df.filter("entry_type = 'Purchase' AND location_code != ''"),
        ["document_no AS receipt_no", "item_no"],
        posted_location="min(location_code)",
    )
    enriched_df = with_columns(
        lookup_join(lead_times_df, receipt_locations_df, ["receipt_no", "item_no"]),
        location_code="coalesce(location_code, posted_location)",
        actual_days="try_cast(actual_days AS BIGINT)",
    )
    return project(enriched_df, ", ".join(lead_times_df.columns))


def write_with_location_coverage(
    store: Store, table_name: str, df: DataFrame
) -> DataFrame:
    """Overwrite a location-enriched table and log how many rows have a location."""
    written_df, counts = store.write_measured(
        table_name, df, located="count(location_code)", size="count(*)"
    )
    log.info(
        "%s: %d of %d rows have a location",
        table_name,
        counts["located"],
        counts["size"],
    )
    return written_df
