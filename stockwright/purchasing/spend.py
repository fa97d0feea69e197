"""Compute vendor spend by several methods and reconcile the results.

Joining receipts to archived orders yields one row per order version, so the raw sum overstates
spend. Comparing it with the deduplicated sum and the value ledger shows the excess per vendor.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockwright.functions import erp
from stockwright.functions.dates import Period
from stockwright.functions.money import format_money
from stockwright.functions.sql import literal, is_in, total
from stockwright.operators.frames import (
    with_columns,
    create_local_df,
    project,
    aggregate_by,
)

_KEYS = ["vendor_no", "period"]
_MEASURES = """coalesce(receipt_rows, 0) AS receipt_rows, coalesce(unique_lines, 0) AS unique_lines,
    CAST(coalesce(CAST(receipt_rows AS DECIMAL(20, 0)) / unique_lines, 1) AS DECIMAL(15, 2))
        AS dup_factor,
    double(raw_spend) AS raw_spend, double(dedup_spend) AS dedup_spend, ledger_spend"""


def _explode_periods(
    df: DataFrame, date_col: str, periods: Sequence[Period]
) -> DataFrame:
    """Emit each row that has a vendor once per period containing its ``date_col``."""
    period_exprs = ", ".join(
        f"if({p.contains(date_col)}, {literal(p.name)}, NULL)" for p in periods
    )
    filtered = df.filter(
        f"vendor_no != '' AND ({' OR '.join(p.contains(date_col) for p in periods)})"
    )
    return filtered.selectExpr("*", f"explode(array({period_exprs})) AS period").filter(
        "period IS NOT NULL"
    )


def aggregate_receipt_spend(
    lead_times: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Sum receipt spend per vendor and period, both raw and deduplicated by receipt and item."""
    receipts = _explode_periods(
        lead_times.filter("item_no != ''"), "receipt_date", periods
    )
    lines = aggregate_by(
        receipts,
        [*_KEYS, "company", "receipt_no", "item_no"],
        copies="count(*)",
        raw="sum(qty_received * coalesce(unit_cost, 0))",
        once="max(qty_received) * max(coalesce(unit_cost, 0))",
    )
    return aggregate_by(
        lines,
        _KEYS,
        receipt_rows="sum(copies)",
        unique_lines="count(*)",
        raw_spend="sum(raw)",
        dedup_spend="sum(once)",
    )


def ledger_spend(value_entries: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Sum the actual cost of purchase value entries per vendor and period."""
    purchases = with_columns(
        value_entries.filter(erp.IS_PURCHASE), vendor_no="source_no"
    )
    return aggregate_by(
        _explode_periods(purchases, "posting_date", periods),
        _KEYS,
        ledger_spend=total("cost_amount_actual"),
    )


def aggregate_order_spend(
    order_lines: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Sum the value received on open orders per vendor, assigning periods by order date."""
    received_lines = _explode_periods(
        order_lines.filter("quantity_received > 0"), "order_date", periods
    )
    return aggregate_by(
        received_lines, _KEYS, po_spend="sum(quantity_received * unit_cost)"
    )


def diagnose_top_vendors(
    lead_times: DataFrame, value_entries: DataFrame, period: Period, top_n: int = 20
) -> DataFrame:
    """Rank the top vendors by raw receipt spend and report how much it is overstated."""
    spend = aggregate_receipt_spend(lead_times, [period]).join(
        ledger_spend(value_entries, [period]), _KEYS, "left"
    )
    top_vendors = spend.orderBy(
        ["raw_spend", "vendor_no"], ascending=[False, True]
    ).limit(top_n)
    ranked = with_columns(
        top_vendors, spend_rank="row_number() OVER (ORDER BY raw_spend DESC, vendor_no)"
    )
    return project(ranked, f"vendor_no, spend_rank, {_MEASURES}")


def diagnose_vendors(
    lead_times: DataFrame,
    value_entries: DataFrame,
    periods: Sequence[Period],
    vendors: Sequence[str],
) -> DataFrame:
    """Return spend diagnostics for user-supplied vendor codes, including those with no matches."""
    vendor_codes = sorted({vendor.upper() for vendor in vendors})
    vendor_periods = create_local_df(
        lead_times.sparkSession,
        [(code, period.name) for code in vendor_codes for period in periods],
        "vendor_no STRING, period STRING",
    )
    receipts = aggregate_receipt_spend(
        lead_times.filter(is_in("vendor_no", vendor_codes)), periods
    )
    ledger = ledger_spend(
        value_entries.filter(is_in("source_no", vendor_codes)), periods
    )
    return project(
        vendor_periods.join(receipts, _KEYS, "left").join(ledger, _KEYS, "left"),
        f"vendor_no, period, {_MEASURES}, {format_money('ledger_spend')} AS ledger_text",
    )


def reconcile_spend(
    lead_times: DataFrame,
    value_entries: DataFrame,
    order_lines: DataFrame,
    period: Period,
) -> DataFrame:
    """Return each vendor's four spend measures and their range; a measure with no data is null."""
    spend = (
        aggregate_receipt_spend(lead_times, [period])
        .join(ledger_spend(value_entries, [period]), _KEYS, "full")
        .join(aggregate_order_spend(order_lines, [period]), _KEYS, "full")
    )
    spend_exprs = (
        "double(raw_spend), double(dedup_spend), double(ledger_spend), double(po_spend)"
    )
    return project(
        spend,
        f"""vendor_no, double(raw_spend) AS raw_spend, double(dedup_spend) AS dedup_spend,
        ledger_spend, double(po_spend) AS po_spend,
        greatest({spend_exprs}) AS highest_spend, least({spend_exprs}) AS lowest_spend""",
    )
