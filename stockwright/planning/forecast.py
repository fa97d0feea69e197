"""Monthly demand forecasts per item.

Most items have intermittent, lumpy demand, which a mean overestimates in nearly every month; a few
sell continuously and follow their recent level and seasonality. Items are therefore grouped by how
many of the last twelve months had demand, several estimators are backtested on the quarters just
before the forecast, and each group uses the one with the lowest error. This gives the typical
quantity: the best point forecast for a single item and month, which is 0 for items that rarely sell.

Typical quantities sum to far less than total usage, so they are unsuitable for inventory planning.
Use the expected quantity instead: total business volume, extrapolated by its growth and allocated by
each item's share of last-year and all-time usage. Both quantities are scaled by seasonal indices
estimated from all years, legacy and live.

Everything is computed by aggregation: an item's history is one short array, and the model has one
row per active-month count.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean, median, variance

from pyspark.sql import DataFrame

from stockwright.functions.dates import add_months, format_year_month, month_index
from stockwright.functions.sql import amount, literal, total
from stockwright.operators.frames import (
    with_columns,
    with_columns_once,
    project,
    aggregate_by,
)
from stockwright.planning.usage import get_usage_entries
from stockwright.sinks.scratch import checkpoint

WINDOW = 12
BACKTEST_ORIGINS = (3, 6, 9)
# Much of a year's growth comes from large one-off orders, so only this fraction is extrapolated.
GROWTH_DAMPING = 0.5
# Weight of all-time usage, versus last-year usage, in an item's share of total volume.
HISTORY_WEIGHT = 0.5


def _mean_expr(array_col: str, first: int, last: int) -> str:
    return f"({' + '.join(f'{array_col}[{i}]' for i in range(first, last + 1))}) / {last - first + 1}"


# ``recent`` holds twelve monthly totals, newest first; ``ranked`` holds them sorted ascending.
ESTIMATORS = {
    "median": _mean_expr("ranked", 5, 6),
    "middle_half": _mean_expr("ranked", 3, 8),
    "trimmed_mean": _mean_expr("ranked", 1, 10),
    "median_and_quarter": f"({_mean_expr('ranked', 5, 6)} + {_mean_expr('recent', 0, 2)}) / 2",
    "half_year": _mean_expr("recent", 0, 5),
    "quarter_and_last_season": f"({_mean_expr('recent', 0, 2)} + {_mean_expr('recent', 9, 11)}) / 2",
}


def _with_levels(histories: DataFrame, months_back: str) -> DataFrame:
    """Add each estimator's level and the item's active-month count as of ``months_back`` months ago."""
    window_expr = f"slice(history, {months_back} + 1, {WINDOW})"
    return with_columns(
        with_columns_once(
            histories, recent=window_expr, ranked=f"sort_array({window_expr})"
        ),
        active_months=" + ".join(f"int(recent[{i}] > 0)" for i in range(WINDOW)),
        levels=f"array({', '.join(f'greatest({level}, 0D)' for level in ESTIMATORS.values())})",
    )


def _select_best_estimators(histories: DataFrame) -> DataFrame:
    """Return the index of the estimator with the lowest absolute backtest error for each group."""
    origins_expr = f"explode(array({', '.join(map(str, BACKTEST_ORIGINS))})) AS back"
    backtests = _with_levels(histories.selectExpr("history", origins_expr), "back")

    def error_expr(index: int) -> str:
        abs_error_sum = " + ".join(
            f"abs(history[back - {n}] - levels[{index}])" for n in (1, 2, 3)
        )
        return f"struct(sum(CAST({abs_error_sum} AS DECIMAL(28, 4))) AS error, {index} AS position)"

    error_exprs = ", ".join(map(error_expr, range(len(ESTIMATORS))))
    return aggregate_by(
        backtests,
        ["active_months"],
        estimator=f"array_min(array({error_exprs})).position",
    )


def _seasonal_indices(volumes: Mapping[int, float]) -> list[float]:
    """Estimate seasonal indices for the next twelve months from ``volumes``, keyed by age in months.

    Each past month is divided by its centred moving average. The median ratio per calendar month is
    shrunk toward 1 to the extent that year-to-year noise explains the variance between months.
    """
    ratios = [[] for _ in range(WINDOW)]
    for age, volume in volumes.items():
        centred_window = [volumes.get(age + offset, 0) for offset in range(-6, 7)]
        if all(centred_window):
            ratios[-age % WINDOW].append(
                2 * volume / (fmean(centred_window[1:]) + fmean(centred_window[:-1]))
            )
    if min(map(len, ratios)) < 2:
        return [1.0] * WINDOW
    medians = list(map(median, ratios))
    noise_var = fmean(variance(samples) / len(samples) for samples in ratios)
    observed_var = variance(medians)
    signal_weight = max(1 - noise_var / observed_var, 0) if observed_var else 0
    return [
        1 + signal_weight * (month_median / fmean(medians) - 1)
        for month_median in medians
    ]


def _growth_factor(volumes: Mapping[int, float], horizon: int) -> float:
    """Return the damped growth factor ``horizon`` months ahead, relative to the last year's mean."""
    last_year, prior_year = (
        [volumes.get(age, 0) for age in range(start, start + WINDOW)]
        for start in (1, 13)
    )
    if not all(last_year + prior_year):
        return 1.0
    years_ahead = (horizon + (WINDOW + 1) / 2) / WINDOW
    return min(max(sum(last_year) / sum(prior_year), 0.5), 2) ** (
        GROWTH_DAMPING * years_ahead
    )


def forecast_demand(
    item_ledger: DataFrame, first_month: date, num_months: int = 3
) -> DataFrame:
    """Forecast ``num_months`` months starting at ``first_month``, using only entries posted before it.

    ``forecast_qty`` is the typical quantity and ``expected_qty`` the expected quantity. ``actual_qty``
    is the month's usage in the ledger, and ``naive_qty`` is a baseline: the usage in the month before
    the forecast starts.
    """
    origin = month_index(literal(first_month))
    end_date = add_months(first_month.replace(day=1), num_months)
    history_months = WINDOW + max(BACKTEST_ORIGINS)
    monthly_usage = checkpoint(
        aggregate_by(
            get_usage_entries(item_ledger).filter(
                f"posting_date < {literal(end_date)}"
            ),
            ["item_no", f"{origin} - {month_index('posting_date')} AS age"],
            used="sum(usage)",
        )
    )
    volumes = dict(
        aggregate_by(
            monthly_usage.filter("age > 0"), ["age"], v="double(sum(greatest(used, 0)))"
        ).collect()
    )
    seasonal_indices = _seasonal_indices(volumes)
    seasonal_expr, growth_expr = (
        f"double(array({', '.join(literal(float(factor_fn(horizon))) for horizon in range(num_months))})[ahead])"
        for factor_fn in (
            lambda horizon: seasonal_indices[horizon % WINDOW],
            lambda horizon: _growth_factor(volumes, horizon),
        )
    )
    last_year_share = sum(volumes.get(age, 0) for age in range(1, WINDOW + 1)) / (
        sum(volumes.values()) or 1
    )
    annual_level_expr = f"{1 - HISTORY_WEIGHT}D * last_year + {HISTORY_WEIGHT * last_year_share}D * all_years"

    item_usage = aggregate_by(
        monthly_usage,
        ["item_no"],
        by_age=f"map_from_entries(collect_list(if(age <= {history_months}, (age, used), NULL)))",
        last_year=total("greatest(used, 0)", where=f"age BETWEEN 1 AND {WINDOW}"),
        all_years=total("greatest(used, 0)", where="age > 0"),
        oldest="max(age)",
    )
    history_exprs = ", ".join(
        f"coalesce(double(by_age[{age}]), 0D)" for age in range(1, history_months + 1)
    )
    histories = with_columns_once(
        item_usage.filter("oldest > 0"), history=f"array({history_exprs})"
    )
    model = _select_best_estimators(histories).hint("broadcast")
    fitted = _with_levels(histories, "0").join(model, "active_months", "left")
    return project(
        fitted.selectExpr("*", f"explode(sequence(0, {num_months - 1})) AS ahead"),
        f"""item_no, {format_year_month(f"({origin} + ahead)")} AS year_month,
        {amount("coalesce(by_age[-ahead], 0)")} AS actual_qty,
        {amount("coalesce(by_age[1], 0)")} AS naive_qty,
        levels[coalesce(estimator, 0)] * {seasonal_expr} AS forecast_qty,
        ({annual_level_expr}) / {WINDOW} * {seasonal_expr} * {growth_expr} AS expected_qty""",
    )
