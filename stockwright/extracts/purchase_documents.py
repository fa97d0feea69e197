"""Open order, receipt and return extracts, built by joining document headers to their lines."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.config import PURCHASING_YEARS
from stockwright.functions import erp
from stockwright.functions.dates import within_years
from stockwright.functions.sql import amount, literal
from stockwright.operators.frames import with_columns, project, aggregate_by
from stockwright.operators.joins import lookup_join

# Join key between headers and lines within a single stage.
DOCUMENT_KEY = ("company", "document_no", "document_type", "occurrence", "version_no")

# Values outside this range indicate a data entry error or a reused order number.
IS_PLAUSIBLE_LEAD_TIME = "actual_days BETWEEN 1 AND 365"


def select_stage(
    documents: DataFrame, stage: str, condition: str, projection: str
) -> DataFrame:
    """Filter headers or lines by stage and condition, and select the document key and projection."""
    filtered = documents.filter(f"stage = {literal(stage)} AND {condition}")
    return project(filtered, f"{', '.join(DOCUMENT_KEY)}, {projection}")


def open_order_lines(headers: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Return item lines of open orders placed in the last two years.

    ``days_late`` keeps increasing for fully received lines, but ``is_late`` requires an outstanding
    quantity. ``qty_rni`` and ``rni_value`` are the quantity and value received but not invoiced.
    """
    orders = select_stage(
        headers,
        "open",
        f"{erp.IS_ORDER} AND {within_years('order_date', PURCHASING_YEARS, as_of)}",
        f"""vendor_no, vendor_name, order_date, expected_receipt_date, status, location_code,
        purchaser_code, {erp.promised_date()} AS promised_date,
        greatest(datediff({literal(as_of)}, {erp.promised_date()}), 0) AS days_late,
        coalesce(trim(vendor_order_no), '') = '' AS unconfirmed""",
    )
    item_lines = select_stage(
        lines,
        "open",
        f"{erp.IS_ORDER} AND {erp.IS_ITEM_LINE}",
        """line_no, item_no, description, quantity, quantity_received, outstanding_quantity,
        completely_received, drop_shipment, direct_unit_cost, unit_cost_lcy,
        quantity_received - quantity_invoiced AS qty_rni""",
    )
    return project(
        item_lines.join(orders, list(DOCUMENT_KEY)),
        f"""company, document_no AS po_no, occurrence, version_no, line_no, vendor_no, vendor_name,
        order_date, expected_receipt_date, status, location_code, purchaser_code, item_no,
        description, quantity, quantity_received, outstanding_quantity, completely_received,
        drop_shipment, coalesce(nullif(direct_unit_cost, 0), unit_cost_lcy, 0) AS unit_cost,
        promised_date, coalesce(days_late > 0 AND outstanding_quantity > 0, false) AS is_late,
        days_late, unconfirmed, {amount("qty_rni")} AS qty_rni,
        qty_rni * direct_unit_cost AS rni_value""",
    )


def returned_lines(headers: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Extract item lines returned to vendors in the last two years."""
    returns = select_stage(
        headers,
        "return",
        within_years("posting_date", PURCHASING_YEARS, as_of),
        "vendor_no, posting_date, order_no",
    )
    item_lines = select_stage(
        lines,
        "return",
        f"{erp.IS_ITEM_LINE} AND quantity > 0",
        "line_no, item_no, description, quantity, direct_unit_cost, return_reason",
    )
    return project(
        item_lines.join(returns, list(DOCUMENT_KEY)),
        """company, document_no AS return_no, line_no, vendor_no, posting_date,
        order_no AS return_order_no, item_no, description, quantity,
        direct_unit_cost AS unit_cost, return_reason""",
    )


def get_receipt_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return item lines of posted receipts that reference an order."""
    receipts = select_stage(
        headers, "receipt", "order_no != ''", "order_no, vendor_no, posting_date"
    )
    item_lines = select_stage(
        lines,
        "receipt",
        f"{erp.IS_ITEM_LINE} AND quantity > 0",
        "item_no, quantity, direct_unit_cost",
    )
    return project(
        item_lines.join(receipts, list(DOCUMENT_KEY)),
        """company, document_no AS receipt_no, order_no AS po_no, item_no, vendor_no,
        posting_date AS receipt_date, quantity AS qty_received, direct_unit_cost AS unit_cost""",
    )


def _get_archived_order_dates(headers: DataFrame) -> DataFrame:
    """Return the distinct date combinations across each order's archived versions.

    Document numbers are reused, so only the latest occurrence is kept, and only if it is an order.
    """
    archive = headers.filter("stage = 'archive'").withColumnRenamed(
        "document_no", "po_no"
    )
    latest_occurrences = aggregate_by(
        archive, ["company", "po_no"], occurrence="max(occurrence)"
    )
    versions = project(
        archive.filter(f"{erp.IS_ORDER} AND order_date IS NOT NULL"),
        "company, po_no, occurrence, order_date, expected_receipt_date, requested_receipt_date",
    )
    return lookup_join(
        versions.distinct(),
        latest_occurrences,
        ["company", "po_no", "occurrence"],
        "inner",
    )


def match_receipts_to_orders(
    receipt_lines: DataFrame, headers: DataFrame, as_of: date
) -> DataFrame:
    """Join the last two years of :func:`get_receipt_lines` to archived orders and add lead times.

    Each line yields one row per distinct date combination of its order. Without a promised date,
    ``on_time`` is null rather than false, so those lines do not count against the vendor.
    """
    recent_receipts = receipt_lines.filter(
        within_years("receipt_date", PURCHASING_YEARS, as_of)
    )
    matched = lookup_join(
        recent_receipts,
        _get_archived_order_dates(headers),
        ["company", "po_no"],
        "inner",
    )
    return with_columns(
        matched,
        promised_date=erp.promised_date(),
        actual_days="datediff(receipt_date, order_date)",
        promised_days=f"datediff({erp.promised_date()}, order_date)",
        days_variance=f"datediff(receipt_date, {erp.promised_date()})",
        on_time=f"receipt_date <= {erp.promised_date()}",
    )


def get_receipts_with_plausible_lead_time(
    headers: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Filter the output of :func:`match_receipts_to_orders` to lead times of 1 to 365 days."""
    return match_receipts_to_orders(
        get_receipt_lines(headers, lines), headers, as_of
    ).filter(IS_PLAUSIBLE_LEAD_TIME)


def observed_lead_times(headers: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Join :func:`get_receipts_with_plausible_lead_time` to line-level expected dates and deduplicate.

    Receipts do not reference an order line, so the join fans out for items with several dates.
    Remove this fan-out before summing amounts; the spend diagnostics show the difference.
    """
    line_dates = project(
        lines.filter("stage = 'archive'"),
        """company, document_no AS po_no, occurrence, item_no,
        expected_receipt_date AS line_expected_date""",
    )
    joined = lookup_join(
        get_receipts_with_plausible_lead_time(headers, lines, as_of),
        line_dates.distinct(),
        ["company", "po_no", "occurrence", "item_no"],
    )
    return project(
        joined,
        """company, receipt_no, po_no, item_no, vendor_no, receipt_date, order_date,
        expected_receipt_date, requested_receipt_date, line_expected_date, promised_date,
        actual_days, promised_days, days_variance, on_time, qty_received, unit_cost""",
    ).distinct()
