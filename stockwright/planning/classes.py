"""ABC classification by annualized spend and XYZ classification by demand variability.

Classification uses exact sums, so the result is deterministic for items exactly on a threshold.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockwright.config import PLANNING_DEFAULTS, PlanningParameters
from stockwright.functions.dates import Period, add_months, month_index
from stockwright.functions.sql import compare_scaled, to_fraction, ratio
from stockwright.operators.frames import project, union_by_name, aggregate_by
from stockwright.operators.ordered import with_running_total
from stockwright.planning.cards import with_item_fields
from stockwright.planning.usage import STOCK_KEY, daily_rate_expr, get_usage_entries


def _with_spend(demand: DataFrame, item_cards: DataFrame) -> DataFrame:
    """Compute usage over the lookback window (``used``) and its cost (``spend``), floored at 0."""
    return project(
        with_item_fields(demand, item_cards, "unit_cost"),
        """item_no, location_code, greatest(total_qty_used, 0) AS used,
        used * greatest(unit_cost, 0) AS spend""",
    )


def _classify(
    spend: DataFrame, group_keys: Sequence[str], parameters: PlanningParameters
) -> DataFrame:
    """Assign ABC classes by the cumulative share of spend before each item.

    The item that crosses a threshold therefore stays in the higher class.
    """

    def share_below(threshold: float) -> str:
        return compare_scaled(
            "weight_before", "<", to_fraction(threshold), "weight_total"
        )

    return project(
        with_running_total(spend, group_keys, ["-spend", "item_no"], "spend"),
        f"""* EXCEPT (spend, position, weight_before, weight_total),
        {daily_rate_expr("spend", parameters)} * {parameters.working_days_year} AS annualized_spend,
        position AS abc_rank, {ratio("weight_before", "weight_total")} AS share_before,
        CASE
            WHEN {share_below(parameters.abc_a_threshold)} THEN 'A'
            WHEN {share_below(parameters.abc_b_threshold)} THEN 'B'
            ELSE 'C'
        END AS abc_class""",
    )


def abc_by_location(
    demand: DataFrame,
    item_cards: DataFrame,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Rank and classify items within each location. Scales to locations of any size."""
    return _classify(_with_spend(demand, item_cards), ["location_code"], parameters)


def abc_overall(
    demand: DataFrame,
    item_cards: DataFrame,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Rank and classify all items that have an item card or demand, across all locations."""
    items = union_by_name(
        [_with_spend(demand, item_cards), item_cards.select("item_no")]
    )
    return _classify(
        aggregate_by(items, ["item_no"], spend="coalesce(sum(spend), 0)"),
        [],
        parameters,
    )


def classify_xyz(
    item_ledger: DataFrame,
    as_of: date,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Classify by the coefficient of variation of monthly usage over the last twelve full months.

    Months without usage count as 0. They add nothing to a sum or a sum of squares, so they do not
    need to be zero-filled.
    """
    month_start = as_of.replace(day=1)
    trailing_year = Period(
        "year", add_months(month_start, -12), month_start - timedelta(days=1)
    )
    monthly_usage = aggregate_by(
        get_usage_entries(item_ledger).filter(trailing_year.contains("posting_date")),
        [*STOCK_KEY, f"{month_index('posting_date')} AS month"],
        used="sum(usage)",
    )
    scaled_variance_expr = "12 * sum(used * used) - sum(used) * sum(used)"
    usage_stats = aggregate_by(
        monthly_usage, STOCK_KEY, year_sum="sum(used)", spread=scaled_variance_expr
    )

    def cov_at_most(threshold: float) -> str:
        return compare_scaled(
            "spread", "<=", to_fraction(threshold) ** 2, "year_sum * year_sum"
        )

    return project(
        usage_stats,
        f"""item_no, location_code, double(year_sum) / 12 AS monthly_mean,
        sqrt(spread) / 12 AS monthly_std, if(year_sum > 0, sqrt(spread) / year_sum, NULL) AS cov,
        CASE
            WHEN year_sum > 0 AND {cov_at_most(parameters.xyz_x_threshold)} THEN 'X'
            WHEN year_sum > 0 AND {cov_at_most(parameters.xyz_y_threshold)} THEN 'Y'
            ELSE 'Z'
        END AS xyz_class""",
    )
