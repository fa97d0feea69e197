"""Spend analysis and planning on a store built from CSV exports, for use without an ERP replica.

Loaded tables contain labels and doubles. Labels are mapped to ERP codes here so that the same
transformations can be reused. Spend analysis uses the loaded values as is. Planning uses the ERP's
fixed-point hundredths and raises an error if a value overflows the ERP's precision.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stockwright.config import COMPANIES, PlanningParameters
from stockwright.functions.dates import Period
from stockwright.functions.erp import ENTRY_TYPE_LABELS
from stockwright.functions.sql import as_decimal, choose, literal, ratio
from stockwright.loading import feeds
from stockwright.operators.frames import with_columns, aggregate_by
from stockwright.planning.usage import spike_log
from stockwright.planning.worksheet import PlanningInputs, write_worksheet
from stockwright.purchasing import delivery, spend
from stockwright.sinks.store import Store

_ENTRY_TYPE = choose(
    "lower(entry_type)",
    {label.lower(): code for code, label in ENTRY_TYPE_LABELS.items()},
    "-1",
)


def _decimal_casts(scale: int, *columns: str) -> dict[str, str]:
    def build_cast_expr(column: str) -> str:
        error = f"raise_error('{column} ' || {column} || ' has more than {15 - scale} digits')"
        return f"if({column} IS NULL, NULL, coalesce(try_cast({column} AS DECIMAL(15, {scale})), {error}))"

    return {column: build_cast_expr(column) for column in columns}


def _read_lead_times(store: Store, live: str = COMPANIES.live) -> DataFrame:
    receipts = store.read(feeds.LEAD_TIMES.table)
    return with_columns(
        receipts, company=literal(live), receipt_date="actual_receipt_date"
    )


def _read_item_ledger(store: Store) -> DataFrame:
    entries = store.read(feeds.ITEM_LEDGER.table)
    return with_columns(
        entries,
        company="company_source",
        entry_type=_ENTRY_TYPE,
        **_decimal_casts(2, "quantity"),
    )


def _read_order_lines(store: Store) -> DataFrame:
    return store.read(feeds.PURCHASE_ORDERS.table)


def _read_value_entries(store: Store, period: Period) -> DataFrame:
    entries = store.read(feeds.VALUE_ENTRIES.table)
    if "posting_month" in entries.columns:
        entries = entries.filter(
            period._replace(first=period.first.replace(day=1)).contains("posting_month")
        )
    return with_columns(
        entries,
        entry_type=_ENTRY_TYPE,
        cost_amount_actual=as_decimal("cost_amount_actual"),
    )


def diagnose_spend(
    store: Store, period: Period, vendors: Sequence[str] = ()
) -> DataFrame:
    """Return spend diagnostics for the given vendors, or for the top twenty by default."""
    if vendors:
        return spend.diagnose_vendors(
            _read_lead_times(store),
            _read_value_entries(store, period),
            [period],
            vendors,
        )
    return spend.diagnose_top_vendors(
        _read_lead_times(store), _read_value_entries(store, period), period
    )


def reconcile_spend(store: Store, period: Period) -> DataFrame:
    """Reconcile four measures of spend for each vendor."""
    value_entries = _read_value_entries(store, period)
    return spend.reconcile_spend(
        _read_lead_times(store), value_entries, _read_order_lines(store), period
    )


def score_suppliers(store: Store, live: str = COMPANIES.live) -> DataFrame:
    """Write the supplier scorecard. Fill rates use open orders because a store has no order archive."""
    fill_pct_numerator = "100 * sum(least(quantity, greatest(quantity_received, 0)))"
    fill_rates = aggregate_by(
        _read_order_lines(store).filter("quantity > 0"),
        [f"{literal(live)} AS company", "po_no"],
        fill_pct=ratio(fill_pct_numerator, "sum(quantity)"),
    )
    returns = with_columns(store.read(feeds.RETURNS.table), company=literal(live))
    receipts = _read_lead_times(store, live).filter("receipt_date IS NOT NULL")
    scores = delivery.build_scorecard(
        receipts, fill_rates, returns, _read_item_ledger(store)
    )
    return store.write_stamped("supplier_scorecard", scores)


def log_spikes(
    store: Store,
    as_of: date,
    parameters: PlanningParameters,
    live: str = COMPANIES.live,
) -> DataFrame:
    """Write the demand spike log to the store."""
    customers = with_columns(
        store.read(feeds.CUSTOMERS.table),
        company=literal(live),
        kind="'customer'",
        code="customer_no",
    )
    shipments = with_columns(store.read(feeds.SHIPMENTS.table), order_no="so_no")
    with store.staging() as staging:
        spikes = spike_log(
            _read_item_ledger(store), customers, shipments, staging, as_of, parameters
        )
        return store.write_stamped("spike_log", spikes)


def plan(
    store: Store,
    edits: DataFrame,
    settings: DataFrame,
    as_of: date,
    parameters: PlanningParameters,
) -> DataFrame:
    """Write the demand summary, XYZ classes and planner's worksheet, and return the worksheet."""
    items = store.read(feeds.ITEMS.table)
    cards = with_columns(
        items, **_decimal_casts(2, "order_multiple"), **_decimal_casts(4, "unit_cost")
    )
    inputs = PlanningInputs(_read_item_ledger(store), cards, edits, settings)
    return write_worksheet(inputs, store, as_of, parameters)
