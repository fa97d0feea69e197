"""Inbound supply: open purchase, assembly and production orders.

``pages`` holds the API pages of each source's current pull. These feeds are optional, so a
missing or unreadable feed contributes no rows.
"""

from pyspark.sql import DataFrame

from stockwright.functions import json_values as js
from stockwright.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.sources.api_pages import extract_endpoint_records

SUPPLY_KEY = ("source_system", "item_no", "location_code")
SUPPLY_KINDS = ("on_po", "on_assembly", "in_production")


def get_open_purchases(pages: DataFrame) -> DataFrame:
    """Return purchase order lines with a positive outstanding quantity."""
    lines = project(
        extract_endpoint_records(pages, "purchase_lines").filter(
            f"{js.code('Document_Type')} = 'Order'"
        ),
        f"""source_system, {js.code("No")} AS item_no, {js.code("Location_Code")} AS location_code,
        {js.number("Outstanding_Quantity")} AS incoming, {js.code("Document_No")} AS po_number,
        {js.day("Expected_Receipt_Date")} AS po_due_date, pull_date, page_id, position""",
    )
    return lines.filter("incoming > 0")


def _get_open_work_orders(
    pages: DataFrame, endpoint: str, item_field: str, fallback_field: str
) -> DataFrame:
    """Return open work orders. Item and quantity fields vary by source; a missing quantity counts as open."""
    quantity = "coalesce(Remaining_Quantity, Remaining_Qty, Quantity)"
    return project(
        extract_endpoint_records(pages, endpoint).filter(
            f"{quantity} IS NULL OR {js.number(quantity)} > 0"
        ),
        f"""source_system, coalesce(nullif({js.code(item_field)}, ''), {js.code(fallback_field)}) AS item_no,
        {js.code("Location_Code")} AS location_code, pull_date""",
    )


def parse_supply_records(pages: DataFrame) -> DataFrame:
    """Return the source, item, location, pull date and ``kind`` of each open supply order."""
    order_dfs = (
        get_open_purchases(pages),
        _get_open_work_orders(pages, "assembly_orders", "Item_No", "Assembly_Item_No"),
        _get_open_work_orders(pages, "production_orders", "Source_No", "Item_No"),
    )
    records = union_by_name(
        with_columns(df, kind=f"'{kind}'") for kind, df in zip(SUPPLY_KINDS, order_dfs)
    )
    return records.filter("item_no != ''").select(*SUPPLY_KEY, "pull_date", "kind")


def aggregate_supply_keys(records: DataFrame) -> DataFrame:
    """Aggregate :func:`parse_supply_records` output by source, item and location, with a flag per order kind."""
    return aggregate_by(
        records,
        SUPPLY_KEY,
        **{kind: f"bool_or(kind = '{kind}')" for kind in SUPPLY_KINDS},
    )
