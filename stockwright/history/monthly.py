"""Monthly ledger aggregates across all companies.

Window functions run over monthly totals, so even the highest-volume item has only one row per month.
"""

from pyspark.sql import DataFrame

from stockwright.config import COMPANIES
from stockwright.functions import erp
from stockwright.functions.dates import format_year_month, month_index
from stockwright.functions.sql import amount, literal, ratio, total
from stockwright.operators.frames import with_columns, aggregate_by

_MONTH = f"{month_index('posting_date')} AS month"
_YEAR_MONTH = f"{format_year_month('month')} AS year_month"
_ITEM_MONTH_WINDOW = "PARTITION BY item_no ORDER BY month"


def _aggregate_monthly(entries: DataFrame, **measures: str) -> DataFrame:
    """Aggregate by month index and raw codes, so month and type labels are formatted once per group."""
    keys = ["item_no", erp.LOCATION, _MONTH, "entry_type"]
    return aggregate_by(entries, keys, **measures, txn_count="count(*)").selectExpr(
        "item_no",
        "location_code",
        _YEAR_MONTH,
        f"{erp.entry_type_label()} AS entry_type",
        *measures,
        "txn_count",
    )


def compute_monthly_demand(item_ledger: DataFrame) -> DataFrame:
    """Sum signed and absolute quantity by item, location, month and entry type."""
    return _aggregate_monthly(
        item_ledger, qty_signed=total("quantity"), qty_abs=total("abs(quantity)")
    )


def monthly_value(value_entries: DataFrame) -> DataFrame:
    """Sum cost, sales and invoiced quantity by item, location, month and entry type."""
    return _aggregate_monthly(
        value_entries,
        total_cost_actual=total("cost_amount_actual"),
        total_sales_actual=total("sales_amount_actual"),
        total_qty=total("invoiced_quantity"),
    )


def compute_trailing_demand(
    item_ledger: DataFrame, live_company: str = COMPANIES.live
) -> DataFrame:
    """Compute monthly live and legacy usage per item, with trailing 12-month and prior-year quantities."""
    monthly_usage = aggregate_by(
        item_ledger.filter(erp.IS_USAGE),
        ["item_no", _MONTH],
        live_qty=total("-quantity", where=f"company = {literal(live_company)}"),
        legacy_qty=total("-quantity", where=f"company != {literal(live_company)}"),
    )

    def sum_usage(window_frame: str) -> str:
        return amount(
            f"sum(live_qty + legacy_qty) OVER ({_ITEM_MONTH_WINDOW} RANGE BETWEEN {window_frame})"
        )

    return monthly_usage.selectExpr(
        "item_no",
        _YEAR_MONTH,
        "live_qty",
        "legacy_qty",
        f"{sum_usage('11 PRECEDING AND CURRENT ROW')} AS trailing_12m_qty",
        f"{sum_usage('12 PRECEDING AND 12 PRECEDING')} AS prior_year_qty",
    )


def compute_purchase_cost_trend(value_entries: DataFrame) -> DataFrame:
    """Compare each item's unit cost in every purchase month with its previous purchase month.

    The change is computed by cross-multiplying the exact sums, so an unchanged cost gives exactly 0.
    """
    monthly_purchases = aggregate_by(
        value_entries.filter(erp.IS_PURCHASE),
        ["item_no", _MONTH],
        invoiced_qty=total("invoiced_quantity"),
        cost=total("cost_amount_actual"),
    )
    with_previous = with_columns(
        monthly_purchases.filter("invoiced_qty > 0"),
        before=f"lag(struct(month, invoiced_qty, cost)) OVER ({_ITEM_MONTH_WINDOW})",
    )
    baseline = "before.cost * invoiced_qty"
    return with_previous.selectExpr(
        "item_no",
        _YEAR_MONTH,
        "invoiced_qty",
        "cost",
        f"{ratio('cost', 'invoiced_qty')} AS unit_cost",
        f"{format_year_month('before.month')} AS previous_month",
        f"{ratio('before.cost', 'before.invoiced_qty')} AS previous_unit_cost",
        f"100 * {ratio(f'cost * before.invoiced_qty - {baseline}', baseline)} + 0D AS change_pct",
    )
