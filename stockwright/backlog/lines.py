"""Normalize open sales order lines from API and spreadsheet sources to a common schema.

Stock is not allocated: each line is compared with the total on-hand quantity for its item and location.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockwright.backlog.supply import (
    SUPPLY_KEY,
    aggregate_supply_keys,
    parse_supply_records,
)
from stockwright.functions import json_values as js
from stockwright.functions.money import prorate
from stockwright.functions.parsing import day, flag, number
from stockwright.loading.feeds import Field
from stockwright.loading.records import read_fields
from stockwright.operators.frames import with_columns, project
from stockwright.operators.joins import lookup_join
from stockwright.operators.upserts import deduplicate_keep_last
from stockwright.sources.api_pages import RECORD_ORDER, extract_endpoint_records
from stockwright.sources.landing import Export, Landing

ORDER = ("source_system", "document_no")
LINE_KEY = (*ORDER, "line_no")

IN_STOCK = "In Stock; Ship"
ON_ASSEMBLY = "On Assembly"
IN_PRODUCTION = "In Production"
ON_PO = "On PO"
NEEDS_PO = "Needs PO"

SPREADSHEET_FEED = "OpenOrders"
SPREADSHEET_FIELDS = (
    Field("document_no"),
    Field("line_no", lambda text: f"try_cast({number(text)} AS INT)"),
    Field("customer_no", headers=("Sell-to Customer No.",)),
    *map(Field, ("location_code", "branch_name", "salesperson", "buyer_name")),
    *map(Field, ("vendor_no", "vendor_name")),
    Field("item_no", headers=("No.",)),
    Field("description"),
    Field("quantity", number),
    Field("outstanding_quantity", number),
    Field("uom", headers=("Unit of Measure Code",)),
    Field("outstanding_amount", number),
    Field("shipment_date", day),
    Field("order_date", day),
    Field("qty_on_hand", number, ("Quantity on Hand",)),
    Field("on_po", number),
    Field("is_drop_ship", flag, ("Is DS",)),
)


class PullRecords(NamedTuple):
    """Typed records parsed from API pages, each with its source system and pull date."""

    lines: DataFrame
    headers: DataFrame
    supply: DataFrame


def _parse_line_records(pages: DataFrame) -> DataFrame:
    records = extract_endpoint_records(pages, "sales_lines").filter(
        f"{js.code('Document_Type')} = 'Order'"
    )
    parsed_lines = project(
        records,
        f"""source_system, {js.code("Document_No")} AS document_no,
        try_cast({js.number("Line_No")} AS INT) AS line_no, Sell_to_Customer_No AS customer_no,
        Sell_to_Customer_Name AS customer_name, {js.code("Location_Code")} AS location_code,
        {js.code("No")} AS item_no, Description AS description, {js.number("Quantity")} AS quantity,
        {js.number("Outstanding_Quantity")} AS outstanding_quantity, Unit_of_Measure_Code AS uom,
        {js.number("Line_Amount")} AS line_amount, {js.day("Shipment_Date")} AS shipment_date,
        {js.number("Inventory")} AS qty_on_hand, {js.is_json_boolean("Drop_Shipment", True)} AS is_drop_ship,
        pull_date, page_id, position""",
    )
    return parsed_lines.filter("outstanding_quantity > 0")


def _parse_header_records(pages: DataFrame) -> DataFrame:
    return project(
        extract_endpoint_records(pages, "sales_orders"),
        f"""source_system, {js.code("No")} AS document_no, Created_By AS salesperson,
        {js.day("Order_Date")} AS order_date, pull_date, page_id, position""",
    )


def parse_pull_records(pages: DataFrame) -> PullRecords:
    """Parse line, header and supply records. Duplicate pages yield duplicate records, which is harmless."""
    return PullRecords(
        _parse_line_records(pages),
        _parse_header_records(pages),
        parse_supply_records(pages),
    )


def get_open_lines(records: PullRecords) -> DataFrame:
    """Return deduplicated open order lines, with amounts prorated by outstanding quantity."""
    prorated_amount = prorate("line_amount", "outstanding_quantity", "quantity")
    return with_columns(
        deduplicate_keep_last(records.lines, LINE_KEY, RECORD_ORDER),
        outstanding_amount=prorated_amount,
    )


def get_order_headers(records: PullRecords) -> DataFrame:
    """Return each order's salesperson and order date from its last header record."""
    return deduplicate_keep_last(
        records.headers.drop("pull_date"), ORDER, RECORD_ORDER
    ).drop(*RECORD_ORDER)


def classify_open_lines(records: PullRecords) -> DataFrame:
    """Return the lines from :func:`get_open_lines` with a supply ``status`` column."""
    return with_columns(
        lookup_join(
            get_open_lines(records), aggregate_supply_keys(records.supply), SUPPLY_KEY
        ),
        status=f"""CASE
            WHEN qty_on_hand >= outstanding_quantity THEN '{IN_STOCK}'
            WHEN on_assembly THEN '{ON_ASSEMBLY}'
            WHEN in_production THEN '{IN_PRODUCTION}'
            WHEN on_po THEN '{ON_PO}'
            ELSE '{NEEDS_PO}'
        END""",
    )


def build_api_lines(records: PullRecords) -> DataFrame:
    """Build backlog lines from the current API pulls, with order header fields and supply status."""
    return project(
        lookup_join(classify_open_lines(records), get_order_headers(records), ORDER),
        """source_system, document_no, line_no, customer_no, customer_name, location_code,
        salesperson, item_no, description, quantity, outstanding_quantity, uom, outstanding_amount,
        shipment_date, order_date, qty_on_hand, status, is_drop_ship, pull_date, 'api' AS origin""",
    )


def build_spreadsheet_lines(landing: Landing, exports: Sequence[Export]) -> DataFrame:
    """Build backlog lines from spreadsheet exports, using their on-hand and PO quantities for status."""
    records = with_columns(
        read_fields(landing, exports, SPREADSHEET_FIELDS), source_system="company"
    )
    open_lines = records.filter("document_no != '' AND outstanding_quantity > 0")
    return project(
        deduplicate_keep_last(
            open_lines.drop("file_name", "company"), LINE_KEY, ["row_no"]
        ),
        f"""* EXCEPT (stamp, row_no, on_po, is_drop_ship),
        CASE
            WHEN qty_on_hand >= outstanding_quantity THEN '{IN_STOCK}'
            WHEN on_po > 0 THEN '{ON_PO}'
            ELSE '{NEEDS_PO}'
        END AS status,
        is_drop_ship, stamp AS pull_date, 'spreadsheet' AS origin""",
    )
