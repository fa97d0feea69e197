"""Reconcile purchases across ledgers."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.config import PURCHASING_YEARS
from stockwright.extracts.ledgers import vendor_invoices
from stockwright.functions import erp
from stockwright.functions.dates import format_year_month, month_index, within_years
from stockwright.functions.sql import amount, literal, total
from stockwright.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)


def reconcile_values_with_movements(
    item_ledger: DataFrame, value_entries: DataFrame
) -> DataFrame:
    """Compare each vendor's direct value entry spend with the spend linked via the item ledger.

    Value entries are pre-aggregated per movement before the join, so a null or invalid join key
    shared by many entries does not cause skew.
    """
    vendor_expr = "coalesce(source_no, '') AS vendor_no"
    join_keys = ["company", "entry_no"]
    foreign_key_exprs = ["company", "item_ledger_entry_no AS entry_no"]
    purchase_costs = aggregate_by(
        value_entries.filter(erp.IS_PURCHASE),
        [*foreign_key_exprs, vendor_expr],
        entries="count(*)",
        direct="sum(cost_amount_actual)",
    )
    direct_spend = project(
        purchase_costs.join(
            project(item_ledger, "company, entry_no, true AS known"), join_keys, "left"
        ),
        "company, vendor_no, direct, if(known, 0, entries) AS orphans",
    )
    purchases = item_ledger.filter(erp.IS_PURCHASE).selectExpr(*join_keys, vendor_expr)
    movement_costs = aggregate_by(
        value_entries, foreign_key_exprs, linked="coalesce(sum(cost_amount_actual), 0)"
    )
    linked_spend = with_columns(
        purchases.join(movement_costs, join_keys, "left"), is_movement="true"
    )
    totals = aggregate_by(
        union_by_name([direct_spend, linked_spend]),
        ["company", "vendor_no"],
        movements="count(is_movement)",
        unvalued_movements="count(is_movement) - count(linked)",
        orphan_values="coalesce(sum(orphans), 0)",
        linked_spend=total("linked"),
        direct_spend=total("direct"),
    )
    return with_columns(totals, difference=amount("direct_spend - linked_spend"))


def reconcile_invoices_with_purchases(
    vendor_ledger: DataFrame, value_entries: DataFrame, as_of: date
) -> DataFrame:
    """Compare invoices with inventory purchases per vendor and month, and report overdue amounts."""
    month_expr = f"{month_index('posting_date')} AS month"
    invoices = project(
        vendor_invoices(vendor_ledger, as_of),
        f"""company, vendor_no, {month_expr}, true AS is_invoice, -amount AS invoiced,
        if(is_open AND due_date < {literal(as_of)}, -remaining_amount, NULL) AS overdue""",
    )
    is_recent = within_years("posting_date", PURCHASING_YEARS, as_of)
    purchases = project(
        value_entries.filter(f"{erp.IS_PURCHASE} AND source_no != '' AND {is_recent}"),
        f"company, source_no AS vendor_no, {month_expr}, cost_amount_actual AS purchased",
    )
    totals = aggregate_by(
        union_by_name([invoices, purchases]),
        ["company", "vendor_no", "month"],
        invoice_count="count(is_invoice)",
        invoiced=total("invoiced"),
        purchased=total("purchased"),
        overdue=total("overdue"),
    )
    return project(
        totals,
        f"""company, vendor_no, {format_year_month("month")} AS year_month, invoice_count, invoiced,
        purchased, {amount("invoiced - purchased")} AS difference, overdue""",
    )
