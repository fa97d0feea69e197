"""Entry points for the planning jobs and reports, run against a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.backlog.lines import get_open_lines, parse_pull_records
from stockwright.config import DEFAULT_AS_OF, PLANNING_DEFAULTS, PlanningParameters
from stockwright.extracts.purchase_documents import open_order_lines
from stockwright.functions.dates import add_months
from stockwright.functions.sql import literal
from stockwright.planning import classes, exclusions, reordering, replenishment, usage
from stockwright.planning.cards import get_live_items, resolve_pack_sizes
from stockwright.planning.components import explode_components
from stockwright.planning.forecast import forecast_demand
from stockwright.planning.state import upsert_edits, read_stored_settings
from stockwright.planning.worksheet import (
    PlanningInputs,
    build_recommendations,
    write_worksheet,
)
from stockwright.sinks.scratch import resolve_output_store
from stockwright.sinks.store import Store
from stockwright.sources.api_pages import get_current_pages
from stockwright.sources.tables import PURCHASE_DOCUMENTS, read_table, read_tables


def _read_live_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_live_items(read_table(spark, data_dir, "item_master"))


def _read_planning_inputs(spark: SparkSession, data_dir: str) -> PlanningInputs:
    ledger, edits = read_tables(spark, data_dir, "item_ledger", "planner_edits")
    return PlanningInputs(
        ledger,
        _read_live_items(spark, data_dir),
        edits,
        read_stored_settings(Store(spark, data_dir)),
    )


def _build_demand_summary(
    spark: SparkSession, data_dir: str, as_of: date, parameters: PlanningParameters
) -> DataFrame:
    return usage.demand_summary(
        read_table(spark, data_dir, "item_ledger"), as_of, parameters
    )


def _build_stock_cover(
    demand: DataFrame, item_cards: DataFrame, parameters: PlanningParameters
) -> DataFrame:
    abc = classes.abc_by_location(demand, item_cards, parameters)
    return replenishment.compute_stock_cover(abc, item_cards, parameters)


def demand_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the demand summary: daily usage per item and location, excluding outliers."""
    summary = _build_demand_summary(spark, data_dir, as_of, parameters)
    return resolve_output_store(spark, output).write_stamped("demand_summary", summary)


def abc_by_location(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Rank each location's items by annualized spend and classify them as A, B or C."""
    demand = _build_demand_summary(spark, data_dir, as_of, parameters)
    return classes.abc_by_location(
        demand, _read_live_items(spark, data_dir), parameters
    ).drop("used")


def abc_overall(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Rank items across all locations by annualized spend and classify them as A, B or C."""
    demand = _build_demand_summary(spark, data_dir, as_of, parameters)
    return classes.abc_overall(demand, _read_live_items(spark, data_dir), parameters)


def xyz_classification(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the XYZ classification, which distinguishes steady from erratic demand."""
    xyz = classes.classify_xyz(
        read_table(spark, data_dir, "item_ledger"), as_of, parameters
    )
    return resolve_output_store(spark, output).write_stamped("xyz_classification", xyz)


def spike_log(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the log of demand spikes, with the customer and sales order for each spike."""
    tables = read_tables(
        spark, data_dir, "item_ledger", "address_cards", "shipment_lines"
    )
    store = resolve_output_store(spark, output)
    with store.staging() as staging:
        return store.write_stamped(
            "spike_log", usage.spike_log(*tables, staging, as_of, parameters)
        )


def usage_outlier_clipping(
    spark: SparkSession,
    data_dir: str,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Return usage per item and location after iteratively clipping outliers until none remain."""
    return usage.clip_usage_outliers(
        read_table(spark, data_dir, "item_ledger"), parameters
    )


def item_customer_counts(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count distinct customers per item, both all-time and over the last twelve months."""
    return usage.count_customers(read_table(spark, data_dir, "item_ledger"), as_of)


def pack_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live item's pack size and its source."""
    return resolve_pack_sizes(
        _read_live_items(spark, data_dir), read_table(spark, data_dir, "planner_edits")
    )


def replenishment_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the replenishment plan: safety stock, reorder point, order quantities and bin system."""
    stock_cover = _build_stock_cover(
        _build_demand_summary(spark, data_dir, as_of, parameters),
        _read_live_items(spark, data_dir),
        parameters,
    )
    plan = replenishment.replenishment_plan(
        stock_cover, pack_size(spark, data_dir), parameters
    )
    return resolve_output_store(spark, output).write_stamped("replenishment_plan", plan)


def service_level_safety_stock(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Compute safety stock using the service level and method configured per ABC/XYZ class pair."""
    ledger, settings = read_tables(spark, data_dir, "item_ledger", "app_settings")
    demand = usage.demand_summary(ledger, as_of, parameters)
    stock_cover = _build_stock_cover(
        demand, _read_live_items(spark, data_dir), parameters
    )
    xyz = classes.classify_xyz(ledger, as_of, parameters)
    return replenishment.compute_safety_stock(stock_cover, xyz, settings, parameters)


def aging_overstock(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Return on-hand stock and its value, flagging stock that is aging or covers years of usage."""
    ledger = read_table(spark, data_dir, "item_ledger")
    item_cards = _read_live_items(spark, data_dir)
    demand = usage.demand_summary(ledger, as_of, parameters)
    return replenishment.aging_and_overstock(
        ledger, demand, item_cards, as_of, parameters
    )


def item_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planning exclusion status, source and reason for every item and location."""
    ledger, edits, settings = read_tables(
        spark, data_dir, "item_ledger", "planner_edits", "app_settings"
    )
    stock_keys = exclusions.distinct_stock_keys(ledger)
    return exclusions.with_exclusion(
        stock_keys, _read_live_items(spark, data_dir), edits, settings
    )


def planner_state_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert planner edits into the current reviews, exclusions, box sizes and item supplements."""
    return upsert_edits(
        resolve_output_store(spark, output),
        read_table(spark, data_dir, "planner_edits"),
    )


def stocking_recommendation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Recommend whether to stock each item at each location, with warnings and bin quantities."""
    demand = _build_demand_summary(spark, data_dir, as_of, parameters)
    return build_recommendations(
        _read_planning_inputs(spark, data_dir), demand, as_of, parameters
    )


def item_calculator(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the planner's worksheet, which holds all planning data for each item and location."""
    return write_worksheet(
        _read_planning_inputs(spark, data_dir),
        resolve_output_store(spark, output),
        as_of,
        parameters,
    )


def erp_planning_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the ERP upload file with the reordering policy for each eligible item and location."""
    store = resolve_output_store(spark, output)
    policies = reordering.reordering_policies(
        _read_planning_inputs(spark, data_dir), as_of, parameters
    )
    policies = store.write_stamped(
        "reordering_policies", policies.drop("lead_time_days")
    )
    reordering.export_policies(policies, store.root, as_of)
    return policies


def purchase_proposals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Propose purchases, with vendor and cost, based on stock and open purchase and sales orders."""
    inputs = _read_planning_inputs(spark, data_dir)
    headers, lines, pages = read_tables(
        spark, data_dir, *PURCHASE_DOCUMENTS, "api_pages"
    )
    return reordering.propose_purchases(
        reordering.reordering_policies(inputs, as_of, parameters),
        inputs.cards,
        inputs.item_ledger,
        open_order_lines(headers, lines, as_of),
        get_open_lines(parse_pull_records(get_current_pages(pages))),
        as_of,
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest the last three full months, returning each item's forecasts alongside actuals."""
    first_month = add_months(as_of.replace(day=1), -3)
    return forecast_demand(
        read_table(spark, data_dir, "item_ledger"), first_month
    ).drop("expected_qty")


def demand_outlook(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each item for the current month and the next two, alongside month-to-date usage."""
    posted_entries = read_table(spark, data_dir, "item_ledger").filter(
        f"posting_date <= {literal(as_of)}"
    )
    return forecast_demand(posted_entries, as_of.replace(day=1)).selectExpr(
        "item_no",
        "year_month",
        "expected_qty AS forecast_qty",
        "actual_qty AS used_so_far",
    )


def component_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all components of each manufactured item, including those of its sub-assemblies."""
    return explode_components(read_table(spark, data_dir, "item_ledger"))
