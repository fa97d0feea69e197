"""Rebuild the replenishment plan from stored settings and summarize its value by budget group."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.operators.frames import aggregate_by
from stockwright.planning import classes, replenishment, usage
from stockwright.planning.cards import resolve_pack_sizes, with_item_fields
from stockwright.planning.state import read_stored_parameters, read_stored_settings
from stockwright.sinks.store import Store
from stockwright.sources.settings import with_budget_group


def replan(
    store: Store,
    item_ledger: DataFrame,
    cards: DataFrame,
    edits: DataFrame,
    as_of: date,
) -> DataFrame:
    """Overwrite the store's demand summary and replenishment plan, using its stored parameters.

    Returns the plan's row counts, safety stock value and reorder point value per ABC class and budget
    group. The result reads the store lazily, so materialize it before saving new settings.
    """
    parameters = read_stored_parameters(store)
    demand = store.write_stamped(
        "demand_summary", usage.demand_summary(item_ledger, as_of, parameters)
    )
    cover = replenishment.compute_stock_cover(
        classes.abc_by_location(demand, cards, parameters), cards, parameters
    )
    plan = replenishment.replenishment_plan(
        cover, resolve_pack_sizes(cards, edits), parameters
    )
    plan = store.write_stamped("replenishment_plan", plan)
    plan_with_costs = with_item_fields(plan, cards, "double(unit_cost) AS unit_cost")
    return aggregate_by(
        with_budget_group(plan_with_costs, read_stored_settings(store)),
        ["budget_group", "abc_class"],
        pair_count="count(*)",
        two_bin_count="count_if(system_type = '2-bin')",
        safety_stock_value="sum(safety_stock * greatest(unit_cost, 0))",
        reorder_point_value="sum(reorder_point * greatest(unit_cost, 0))",
    )
