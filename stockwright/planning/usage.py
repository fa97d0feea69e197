"""Usage metrics by item and location: daily rates, demand spikes and customer counts.

Usage is the quantity sold or consumed, so returns count as negative usage. Companies are
aggregated together because they share items and locations.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockwright.config import PLANNING_DEFAULTS, PlanningParameters
from stockwright.functions import erp
from stockwright.functions.dates import Period, period
from stockwright.functions.sql import amount, to_fraction, total
from stockwright.operators import outliers
from stockwright.operators.frames import with_columns, project, aggregate_by
from stockwright.operators.joins import lookup_join
from stockwright.sinks.store import Store

STOCK_KEY = ("item_no", "location_code")


def get_usage_entries(item_ledger: DataFrame) -> DataFrame:
    """Filter to usage entries and add ``usage`` and ``value`` (usage in integer hundredths)."""
    return with_columns(
        item_ledger.filter(erp.IS_USAGE),
        location_code="coalesce(location_code, '')",
        usage="-quantity",
        value="bigint(-quantity * 100)",
    )


def _get_recent_usage(
    item_ledger: DataFrame, as_of: date, parameters: PlanningParameters
) -> DataFrame:
    """Return lookback entries with their group's outlier bounds (null if it cannot have outliers)."""
    lookback = Period(
        "lookback", as_of - timedelta(days=parameters.ile_lookback_days), as_of
    )
    entries = get_usage_entries(item_ledger).filter(lookback.contains("posting_date"))
    k = to_fraction(parameters.outlier_std_dev)
    moments = aggregate_by(entries, STOCK_KEY, **outliers.moment_aggregates())
    bounds = outliers.with_outlier_bounds(
        moments.filter(outliers.can_have_outliers(k)), k
    )
    return lookup_join(entries, bounds, STOCK_KEY)


def daily_rate_expr(quantity: str, parameters: PlanningParameters) -> str:
    """Build a SQL expression for ``quantity`` per working day of the lookback window."""
    return f"double({quantity}) / {float(parameters.lookback_working_days)}D"


def demand_summary(
    item_ledger: DataFrame,
    as_of: date,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Compute average daily usage (``adu``) and entry standard deviation after one outlier removal pass."""
    entries = with_columns(
        _get_recent_usage(item_ledger, as_of, parameters),
        kept="if(value < lowest OR value > highest, NULL, usage)",
    )
    aggregates = aggregate_by(
        entries,
        STOCK_KEY,
        sales=total("kept", where=erp.IS_SALE),
        squares="sum(kept * kept)",
        tx_count="count(kept)",
        tx_count_sales=f"count(if({erp.IS_SALE}, kept, NULL))",
        tx_count_mfg=f"count(if({erp.IS_CONSUMPTION}, kept, NULL))",
        outliers_excluded="count(*) - count(kept)",
        total_qty_used=total("kept"),
        date_last="max(posting_date)",
    )
    variance_numerator = "double(tx_count * squares - total_qty_used * total_qty_used)"
    return project(
        aggregates,
        f"""item_no, location_code, {daily_rate_expr("total_qty_used", parameters)} AS adu,
        if(tx_count > 1, sqrt({variance_numerator} / tx_count / (tx_count - 1)), 0) AS std_dev,
        {daily_rate_expr("sales", parameters)} AS adu_sales,
        {daily_rate_expr("total_qty_used - sales", parameters)} AS adu_mfg,
        tx_count, tx_count_sales, tx_count_mfg, outliers_excluded, total_qty_used, date_last""",
    )


def spike_log(
    item_ledger: DataFrame,
    address_cards: DataFrame,
    shipment_lines: DataFrame,
    staging: Store,
    as_of: date,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Return high outliers in the lookback window, with the customer and sales order for each sale.

    The spikes are written to ``staging`` first so that Spark knows their size and can use them to filter
    the much larger shipments table before any shuffle.
    """
    high_outliers = project(
        _get_recent_usage(item_ledger, as_of, parameters).filter("value > highest"),
        """company, entry_no, item_no, location_code, posting_date, entry_type, document_no, order_no,
        source_no, usage, value, mean, std_dev""",
    )
    spikes = staging.write("spikes", high_outliers)
    join_keys = ["company", "document_no", "item_no"]
    shipments = with_columns(
        shipment_lines.filter("order_no != ''"), document_no="shipment_no"
    )
    spike_shipments = lookup_join(
        shipments, spikes.selectExpr(*join_keys).distinct(), join_keys, "left_semi"
    )
    sales_orders = aggregate_by(spike_shipments, join_keys, sales_order="min(order_no)")
    customers = project(
        address_cards.filter("kind = 'customer'"), "company, code AS source_no, name"
    )
    spikes_with_customers = lookup_join(spikes, customers, ["company", "source_no"])
    return project(
        lookup_join(spikes_with_customers, sales_orders, join_keys),
        f"""company, entry_no, item_no, location_code, posting_date,
        {erp.entry_type_label()} AS entry_type, document_no,
        if({erp.IS_SALE}, sales_order, order_no) AS order_no, source_no,
        if({erp.IS_SALE}, name, NULL) AS customer_name, usage AS quantity, mean / 100 AS item_mean,
        std_dev / 100 AS item_std_dev, (value - mean) / std_dev AS z_score,
        {parameters.ile_lookback_days} AS lookback_window""",
    )


def clip_usage_outliers(
    item_ledger: DataFrame, parameters: PlanningParameters = PLANNING_DEFAULTS
) -> DataFrame:
    """Summarize the full usage history after sigma clipping until no outliers remain.

    One very large order can inflate the standard deviation so that a single pass misses smaller spikes.
    """
    k = to_fraction(parameters.outlier_std_dev)
    return project(
        outliers.sigma_clip(get_usage_entries(item_ledger), STOCK_KEY, k),
        f"""item_no, location_code, rounds, kept AS kept_count, size - kept AS removed_count,
        {amount("kept_sum * 0.01")} AS kept_qty, CAST(least * 0.01 AS DECIMAL(15, 2)) AS min_usage,
        CAST(greatest * 0.01 AS DECIMAL(15, 2)) AS max_usage""",
    )


def count_customers(item_ledger: DataFrame, as_of: date) -> DataFrame:
    """Count distinct customers per item, all-time and over the last twelve months.

    Pre-aggregating by item and customer distributes best-selling items across tasks, which avoids
    skew while keeping the counts exact.
    """
    sales_by_customer = aggregate_by(
        item_ledger.filter(f"{erp.IS_SALE} AND quantity < 0 AND source_no != ''"),
        ["item_no", "source_no"],
        sales="count(*)",
        is_recent=f"bool_or({period('rolling_12m', as_of).contains('posting_date')})",
    )
    return aggregate_by(
        sales_by_customer,
        ["item_no"],
        sale_count="sum(sales)",
        customer_count="count(*)",
        customer_count_12m="count_if(is_recent)",
    )
