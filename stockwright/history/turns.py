"""Inventory value, turnover and gross margin return (GMROI), computed from the value ledger."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions import erp
from stockwright.functions.dates import month_index
from stockwright.functions.sql import literal, ratio, total
from stockwright.operators.frames import with_columns, project, aggregate_by


def compute_inventory_turns(value_entries: DataFrame, as_of: date) -> DataFrame:
    """Compute inventory value, turns and margin per item and location over the last twelve full months.

    Costs and revenue include expected amounts and cover all companies. Average value is the mean of the
    twelve month-end balances. An entry contributes to every balance from its posting month onward, so
    weighting it by the number of those balances allows a single aggregation.
    """
    month_start = literal(as_of.replace(day=1))
    entries = with_columns(
        value_entries.filter(f"posting_date < {month_start}"),
        cost="coalesce(cost_amount_actual, 0) + coalesce(cost_amount_expected, 0)",
        revenue="coalesce(sales_amount_actual, 0) + coalesce(sales_amount_expected, 0)",
        month_ends=f"{month_index(month_start)} - {month_index('posting_date')}",
    )
    is_sale_in_year = f"{erp.IS_SALE} AND month_ends <= 12"
    totals = aggregate_by(
        entries,
        ["item_no", erp.LOCATION],
        opening_value=total("cost", where="month_ends > 12"),
        closing_value=total("cost"),
        month_end_values=total("cost * least(month_ends, 12)"),
        sales=total("revenue", where=is_sale_in_year),
        cost_of_sales=total("-cost", where=is_sale_in_year),
        has_moved="bool_or(month_ends <= 12)",
    )

    def divide_by_average_value(numerator: str) -> str:
        return f"if(month_end_values > 0, {ratio(f'12 * ({numerator})', 'month_end_values')}, NULL)"

    return project(
        totals.filter("has_moved OR opening_value != 0"),
        f"""item_no, location_code, opening_value, closing_value,
        double(month_end_values) / 12 AS average_value, sales, cost_of_sales,
        {divide_by_average_value("cost_of_sales")} AS turns,
        {divide_by_average_value("sales - cost_of_sales")} AS margin_return""",
    )
