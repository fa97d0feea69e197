"""Vendor delivery performance: receiving locations, fill rates, on-time delivery and lead times.

``receipts`` holds receipt lines with lead times, repeated for each order version. Every metric
first deduplicates them to one row per receipt and item.
"""

from pyspark.sql import DataFrame

from stockwright.extracts.masters import explode_catalog_entries
from stockwright.extracts.purchase_documents import select_stage
from stockwright.functions import erp
from stockwright.functions.sql import amount, ratio, total
from stockwright.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.operators.joins import lookup_join
from stockwright.operators.upserts import deduplicate_keep_last

_HAS_ITEM_AND_VENDOR = "item_no != '' AND vendor_no != ''"
_ORDER_KEY = ["company", "po_no"]


def _with_posted_location(
    df: DataFrame, document_column: str, item_ledger: DataFrame
) -> DataFrame:
    """Add the lowest posted location code and the distinct location count per document and item.

    Receipts and returns have no location, so it is looked up from their ledger entries.
    """
    join_keys = ["company", document_column, "item_no"]
    postings = project(
        item_ledger.filter(f"{erp.IS_PURCHASE} AND location_code != ''"),
        f"company, document_no AS {document_column}, item_no, location_code",
    )
    locations = aggregate_by(
        postings.distinct(),
        join_keys,
        location_code="min(location_code)",
        candidates="count(*)",
    )
    return lookup_join(df, locations, join_keys)


def receipt_locations(receipts: DataFrame, item_ledger: DataFrame) -> DataFrame:
    """Return the receiving location for each receipt and item, or null if the ledger has none."""
    receipt_items = project(
        receipts.filter("item_no != ''"), "company, receipt_no, item_no"
    ).distinct()
    return project(
        _with_posted_location(receipt_items, "receipt_no", item_ledger),
        "company, receipt_no, item_no, location_code, coalesce(candidates, 0) AS candidate_count",
    )


def compute_fill_rates(
    headers: DataFrame, lines: DataFrame, receipt_lines: DataFrame
) -> DataFrame:
    """Compute the fill rate of each order's latest archived version from ``receipt_lines``.

    Each item is capped at its ordered quantity, so over-delivery cannot offset another's shortfall.
    """
    version_columns = ["occurrence", "version_no"]
    versions = select_stage(
        headers, "archive", erp.IS_ORDER, "document_no AS po_no, vendor_no, order_date"
    )
    orders = deduplicate_keep_last(
        versions.drop("document_no", "document_type"), _ORDER_KEY, version_columns
    )
    order_lines = select_stage(
        lines,
        "archive",
        f"{erp.IS_ORDER} AND {erp.IS_ITEM_LINE} AND quantity > 0",
        "document_no AS po_no, item_no, quantity AS ordered",
    )
    latest_lines = lookup_join(
        order_lines, orders, [*_ORDER_KEY, *version_columns], "left_semi"
    )
    item_totals = aggregate_by(
        union_by_name([latest_lines, receipt_lines]).filter("item_no != ''"),
        [*_ORDER_KEY, "item_no"],
        ordered=total("ordered"),
        received=total("qty_received"),
    )
    order_totals = aggregate_by(
        item_totals,
        _ORDER_KEY,
        ordered="sum(ordered)",
        filled="sum(least(ordered, received))",
    )
    return project(
        orders.join(order_totals, _ORDER_KEY, "left"),
        f"""company, po_no, occurrence, version_no, vendor_no, order_date,
        {amount("coalesce(ordered, 0)")} AS ordered_qty, {amount("coalesce(filled, 0)")} AS filled_qty,
        {ratio("100 * filled", "ordered")} AS fill_pct""",
    )


def build_scorecard(
    receipts: DataFrame,
    fill_rates: DataFrame,
    returns: DataFrame,
    item_ledger: DataFrame,
) -> DataFrame:
    """Compute on-time delivery, fill rate and returns per vendor, location and month.

    Lines without a promised date count toward the line total but are excluded from on-time metrics.
    """
    group_keys = ["vendor_no", "location_code", "period_start"]
    receipt_lines = aggregate_by(
        receipts.filter(_HAS_ITEM_AND_VENDOR),
        ["company", "receipt_no", "item_no", "po_no", "receipt_date", "vendor_no"],
        quantity="max(qty_received)",
        variance="max(days_variance)",
    )
    return_lines = project(
        returns,
        """company, return_no AS receipt_no, item_no, posting_date AS receipt_date, vendor_no,
        quantity AS returned""",
    )
    # Union receipts and returns so the location lookup against the ledger runs only once.
    documents = union_by_name(
        [with_columns(receipt_lines, is_receipt="true"), return_lines]
    )
    order_metrics = aggregate_by(
        _with_posted_location(documents, "receipt_no", item_ledger),
        [
            "vendor_no",
            erp.LOCATION,
            "trunc(receipt_date, 'month') AS period_start",
            *_ORDER_KEY,
        ],
        lines="count(is_receipt)",
        quantity="sum(quantity)",
        returned="sum(returned)",
        promised="count(variance)",
        punctual="count_if(variance <= 0)",
        variance_sum="sum(variance)",
    )
    scorecard = aggregate_by(
        lookup_join(
            order_metrics, project(fill_rates, "company, po_no, fill_pct"), _ORDER_KEY
        ),
        group_keys,
        total_orders="count_if(lines > 0)",
        on_time_orders="count_if(promised > 0 AND punctual = promised)",
        total_lines="sum(lines)",
        otd_pct=ratio("100 * sum(punctual)", "sum(promised)"),
        avg_days_variance=ratio("sum(variance_sum)", "sum(promised)"),
        fill_rate_pct="avg(fill_pct)",
        return_qty=total("returned"),
        return_pct=ratio("100 * coalesce(sum(returned), 0)", "sum(quantity)"),
    )
    return scorecard.filter("total_lines > 0")


def _deduplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipt lines to one row per receipt and item.

    Lead times are whole days of at most a year, and Spark's exact percentiles keep one counter
    per distinct value. Aggregation state stays small for any vendor, so no approximation is needed.
    """
    return aggregate_by(
        receipts.filter(_HAS_ITEM_AND_VENDOR),
        ["company", "item_no", "vendor_no", "receipt_no"],
        days="max(actual_days)",
        promised_days="max(promised_days)",
    )


def compute_lead_time_gaps(receipts: DataFrame, item_master: DataFrame) -> DataFrame:
    """Compare observed lead times with promised and catalog lead times per item and vendor."""
    keys = ["company", "item_no", "vendor_no"]
    observed = aggregate_by(
        _deduplicate_receipts(receipts),
        keys,
        receipts="count(*)",
        mean_days="avg(days)",
        median_days="median(days)",
        mean_promised_days="avg(promised_days)",
    )
    quoted = aggregate_by(
        explode_catalog_entries(item_master),
        keys,
        catalog_days=f"min({erp.lead_time_days('lead_time_calc')})",
    )
    return with_columns(
        observed.join(quoted, keys, "left"), gap_days="median_days - catalog_days"
    )


def compute_lead_time_percentiles(receipts: DataFrame) -> DataFrame:
    """Compute discrete (non-interpolated) p50, p90 and p95 lead times for each vendor."""
    percentile_exprs = {
        f"p{percentile}_days": f"int(percentile_disc({percentile / 100}) WITHIN GROUP (ORDER BY days))"
        for percentile in (50, 90, 95)
    }
    return aggregate_by(
        _deduplicate_receipts(receipts),
        ["vendor_no"],
        line_count="count(*)",
        **percentile_exprs,
    )
