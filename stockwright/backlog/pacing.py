"""Sales pacing against the monthly budget: run rate and month-end projection.

The window functions in this module operate on one row per budget group and day within a month.
"""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions import erp
from stockwright.functions.dates import count_working_days
from stockwright.functions.sql import amount, literal, ratio, total
from stockwright.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.operators.upserts import deduplicate_keep_last
from stockwright.sources.settings import budget_map, select_settings, with_budget_group

_MONTH_START = "trunc(invoice_date, 'month')"
_MONTH_TO_DATE_WINDOW = (
    f"OVER (PARTITION BY budget_group, {_MONTH_START} ORDER BY invoice_date)"
)


def compute_sales_run_rate(
    value_entries: DataFrame, settings: DataFrame, as_of: date
) -> DataFrame:
    """Compute daily sales, month-to-date sales and the monthly run rate per budget group."""
    sales_by_location = aggregate_by(
        value_entries.filter(f"{erp.IS_SALE} AND posting_date <= {literal(as_of)}"),
        ["location_code", "posting_date AS invoice_date"],
        sales="sum(sales_amount_actual)",
    )
    daily_sales = aggregate_by(
        with_budget_group(sales_by_location, settings),
        ["budget_group", "invoice_date"],
        daily_amount=total("sales"),
    )
    mtd_sales = with_columns(
        daily_sales,
        mtd_amount=amount(f"sum(daily_amount) {_MONTH_TO_DATE_WINDOW}"),
        days_elapsed=count_working_days(_MONTH_START, "invoice_date"),
        days_in_month=count_working_days(_MONTH_START, "last_day(invoice_date)"),
    )
    return with_columns(
        mtd_sales, run_rate=f"{ratio('mtd_amount', 'days_elapsed')} * days_in_month"
    )


def _parse_manual_mtd_amounts(settings: DataFrame) -> DataFrame:
    mtd_amounts = select_settings(
        settings,
        "mtd_invoiced",
        "budget_group",
        "on_date AS invoice_date",
        "coalesce(amount, 0) AS mtd_amount",
        "code",
    )
    return mtd_amounts.filter("budget_group IS NOT NULL AND invoice_date IS NOT NULL")


def compute_daily_invoiced(settings: DataFrame) -> DataFrame:
    """Derive daily invoiced amounts from manually entered month-to-date totals, allowing for date gaps."""
    return project(
        deduplicate_keep_last(
            _parse_manual_mtd_amounts(settings),
            ["budget_group", "invoice_date"],
            ["code"],
        ),
        f"""budget_group, invoice_date, mtd_amount,
        {amount(f"mtd_amount - coalesce(lag(mtd_amount) {_MONTH_TO_DATE_WINDOW}, 0)")} AS daily_amount,
        lead(invoice_date) {_MONTH_TO_DATE_WINDOW} IS NULL AS is_latest""",
    )


def compute_month_end_projection(
    reviewed_orders: DataFrame, settings: DataFrame, as_of: date
) -> DataFrame:
    """Project month-end sales as invoiced to date + shipped not invoiced + orders confirmed for the month."""
    month_start = literal(as_of.replace(day=1))
    as_of_sql = literal(as_of)
    mapped_locations = budget_map(settings).filter("budget_group IS NOT NULL")
    targets = select_settings(settings, "pacing", "*").filter(
        f"on_date = {month_start}"
    )
    mtd_amounts = _parse_manual_mtd_amounts(settings).filter(
        f"invoice_date BETWEEN {month_start} AND {as_of_sql}"
    )
    confirmed_backlog = aggregate_by(
        reviewed_orders.filter("answer = 'Yes'"),
        ["location_code"],
        confirmed="sum(total_amount)",
    )
    projection_inputs = [
        with_columns(
            mapped_locations.join(confirmed_backlog, "location_code", "left"),
            is_mapped="true",
        ),
        deduplicate_keep_last(targets, ["budget_group"], ["code"]),
        deduplicate_keep_last(mtd_amounts, ["budget_group"], ["invoice_date", "code"]),
    ]
    group_totals = aggregate_by(
        union_by_name(projection_inputs),
        ["budget_group"],
        is_mapped="bool_or(is_mapped)",
        budget=total("amount"),
        forecast=total("forecast"),
        actual_invoiced_mtd=total("mtd_amount"),
        current_sni=total("shipped_not_invoiced"),
        confirmed_backlog=total("confirmed"),
    )
    projected_sales = "actual_invoiced_mtd + current_sni + confirmed_backlog"
    return project(
        group_totals.filter("is_mapped"),
        f"""{as_of_sql} AS snapshot_date, * EXCEPT (is_mapped),
        {amount(projected_sales)} AS projected_month_end,
        {amount(f"{projected_sales} - forecast")} AS gap_to_forecast,
        {amount(f"{projected_sales} - budget")} AS gap_to_budget""",
    )
