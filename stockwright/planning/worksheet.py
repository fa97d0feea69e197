"""Build the planner's worksheet: classification, stock cover, recommendations, aging and exclusions."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockwright.config import PLANNING_DEFAULTS, PlanningParameters
from stockwright.planning import classes, exclusions, replenishment, stocking, usage
from stockwright.planning.cards import resolve_pack_sizes
from stockwright.session import run_concurrently
from stockwright.sinks.scratch import checkpoint
from stockwright.sinks.store import Store

WORKSHEET_TABLE = "item_calculator"

# Fill values for rows with no demand in the last twelve months or no stock on hand.
_DEFAULTS = {"xyz_class": "Z", "aging_flag": False, "overstock_flag": False}


class PlanningInputs(NamedTuple):
    item_ledger: DataFrame
    cards: DataFrame
    edits: DataFrame
    settings: DataFrame


def build_recommendations(
    inputs: PlanningInputs,
    demand: DataFrame,
    as_of: date,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Return the ABC class, plan, exclusion and stocking recommendation per eligible item and location."""
    ledger, cards, edits, settings = inputs
    join_keys = list(usage.STOCK_KEY)
    demand = checkpoint(stocking.fill_missing_demand(demand, ledger, edits, as_of))
    abc = classes.abc_by_location(demand, cards, parameters)
    cover = replenishment.compute_stock_cover(abc, cards, parameters)
    plan = replenishment.replenishment_plan(
        cover, resolve_pack_sizes(cards, edits), parameters
    )
    plan = exclusions.with_exclusion(plan, cards, edits, settings)
    return (
        stocking.with_recommendation(
            plan, demand, usage.count_customers(ledger, as_of), cards, edits
        )
        .join(abc.selectExpr(*join_keys, "annualized_spend", "abc_rank"), join_keys)
        .join(
            demand.selectExpr(*join_keys, "std_dev", "adu_sales", "adu_mfg"), join_keys
        )
    )


def write_worksheet(
    inputs: PlanningInputs,
    store: Store,
    as_of: date,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Overwrite the worksheet with the output of :func:`build_recommendations` plus XYZ class and aging.

    The demand summary and XYZ classes are written first, so downstream steps read these small
    tables instead of the ledger.
    """
    ledger = inputs.item_ledger
    join_keys = list(usage.STOCK_KEY)
    intermediate_tables = {
        "demand_summary": usage.demand_summary(ledger, as_of, parameters),
        "xyz_classification": classes.classify_xyz(ledger, as_of, parameters),
    }
    write_tasks = [
        partial(store.write_stamped, *table) for table in intermediate_tables.items()
    ]
    demand, xyz = run_concurrently(store.spark, write_tasks)
    aging = replenishment.aging_and_overstock(
        ledger, demand, inputs.cards, as_of, parameters
    )
    worksheet = (
        build_recommendations(inputs, demand, as_of, parameters)
        .join(aging, join_keys, "left")
        .join(xyz.selectExpr(*join_keys, "xyz_class", "cov"), join_keys, "left")
    )
    return store.write_stamped(WORKSHEET_TABLE, worksheet.fillna(_DEFAULTS))
