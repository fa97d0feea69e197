"""Roll up the static legacy ledgers into a compact store of monthly aggregates."""

import logging
import time
from functools import partial

from pyspark.sql import DataFrame

from stockwright.config import COMPANIES
from stockwright.functions import erp
from stockwright.functions.sql import literal, ratio, total
from stockwright.history import monthly
from stockwright.operators.frames import with_columns, create_local_df
from stockwright.session import run_concurrently
from stockwright.sinks.store import Store, current_timestamp_str
from stockwright.sources.column_names import conform_columns

log = logging.getLogger(__name__)

# Rollup input columns, each mapped to its known aliases.
_KEYS = {
    "company": (),
    "item_no": (),
    "location_code": ("location",),
    "posting_date": (),
    "entry_type": (),
}
_QUANTITIES = {"quantity": ("qty",)}
_AMOUNTS = {
    "cost_amount_actual": ("cost_amt_actual",),
    "sales_amount_actual": ("sales_amt_actual",),
    "invoiced_quantity": ("valued_quantity",),
}
_OPTIONAL_COLUMN_DEFAULTS = {
    "company": "''",
    "sales_amount_actual": "0",
    "invoiced_quantity": "0",
}

_REPORT_SCHEMA = """table_name STRING, source_rows BIGINT, target_rows BIGINT, compression DOUBLE,
    control_total DECIMAL(25, 2), first_month STRING, last_month STRING"""


def _get_legacy_entries(
    table: DataFrame, measures: dict, live_company: str
) -> DataFrame:
    entries = conform_columns(
        table, {**_KEYS, **measures}, _OPTIONAL_COLUMN_DEFAULTS, exact=measures
    )
    return with_columns(
        entries.filter(f"company != {literal(live_company)}"),
        posting_date="try_cast(posting_date AS DATE)",
        **{name: f"CAST({name} AS DECIMAL(18, 5))" for name in measures},
    ).filter("posting_date IS NOT NULL")


def _read_legacy_master_data(source: Store, live_company: str) -> dict[str, DataFrame]:
    if not source.has("item_master"):
        existing_tables = filter(source.has, ("items", "locations"))
        return {f"legacy_{name}": source.read(name) for name in existing_tables}
    is_legacy = f"company != {literal(live_company)}"
    return {
        "legacy_items": source.read("item_master").filter(is_legacy),
        "legacy_locations": source.read("address_cards").filter(
            f"{is_legacy} AND kind = 'location'"
        ),
    }


def _write_rollup(target: Store, table: str, rows: DataFrame, control: str) -> tuple:
    source_count_expr = "coalesce(sum(txn_count), 0)"
    metric_exprs = {
        "source_rows": source_count_expr,
        "target_rows": "count(*)",
        "compression": f"coalesce({ratio(source_count_expr, 'count(*)')}, 0)",
        "control_total": total(control),
        "first_month": "min(year_month)",
        "last_month": "max(year_month)",
    }
    _, metrics = target.write_measured(table, rows, **metric_exprs)
    log.info("Wrote %s: %s", table, metrics)
    return table, *(metrics[name] for name in metric_exprs)


def roll_up_history(
    source: Store, target: Store, live_company: str = COMPANIES.live
) -> DataFrame:
    """Overwrite the monthly rollups and master data in ``target``, and report the compression.

    ``source`` is an ERP replica or a history store, and is not modified. Renamed columns are
    resolved by alias; a missing required column fails the job before anything is written.
    """
    if source.root == target.root:
        raise ValueError(
            f"The rollup needs a store of its own, not its source {source.root}"
        )
    start_time = time.monotonic()
    item_ledger, value_entries, master_tables = run_concurrently(
        source.spark,
        [
            lambda: _get_legacy_entries(
                source.read("item_ledger"), _QUANTITIES, live_company
            ),
            lambda: _get_legacy_entries(
                source.read("value_entries"), _AMOUNTS, live_company
            ),
            lambda: _read_legacy_master_data(source, live_company),
        ],
    )
    demand = monthly.compute_monthly_demand(item_ledger)
    spend = monthly.monthly_value(
        value_entries.filter(f"{erp.entry_type_label()} = 'Purchase'")
    )
    write_results = run_concurrently(
        source.spark,
        [
            partial(
                _write_rollup, target, "legacy_monthly_demand", demand, "qty_signed"
            ),
            partial(
                _write_rollup,
                target,
                "legacy_value_summary",
                spend,
                "total_cost_actual",
            ),
            *(partial(target.write, name, df) for name, df in master_tables.items()),
        ],
    )
    target.write_metadata(
        source=source.root,
        source_bytes=sum(
            source.path(name).size() for name in ("item_ledger", "value_entries")
        ),
        built_at=current_timestamp_str(),
        build_seconds=round(time.monotonic() - start_time, 1),
    )
    return create_local_df(source.spark, write_results[:2], _REPORT_SCHEMA)
