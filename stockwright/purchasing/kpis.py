"""Compute daily purchasing KPIs and compare them with their targets."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions import erp
from stockwright.functions.sql import literal, ratio
from stockwright.operators.frames import project, aggregate_by
from stockwright.operators.joins import lookup_join
from stockwright.sources.settings import select_settings

_IS_OPEN = "outstanding_quantity > 0"

# Each KPI is a (numerator, denominator) pair of aggregates over order lines. Lower is better.
MEASURES = {
    "late_line_pct": (
        f"100 * count_if({_IS_OPEN} AND is_late)",
        f"count_if({_IS_OPEN})",
    ),
    "unconfirmed_pct": (
        f"100 * count_if({_IS_OPEN} AND unconfirmed)",
        f"count_if({_IS_OPEN})",
    ),
    "rni_value": ("coalesce(sum(rni_value), 0)", "1L"),
}


def compute_daily_kpis(
    order_lines: DataFrame, settings: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per location, buyer and KPI. A value equal to its target counts as on target."""
    buyers = select_settings(
        settings, "buyer", "code AS purchaser_code", "label AS buyer_name"
    )
    targets = select_settings(
        settings, "kpi_goal", "code AS kpi_key", "amount AS target"
    )
    kpi_structs = ", ".join(
        f"struct('{key}' AS kpi_key, CAST({numerator} AS DECIMAL(38, 6)) AS above, {denominator} AS below)"
        for key, (numerator, denominator) in MEASURES.items()
    )
    actuals = aggregate_by(
        lookup_join(order_lines, buyers, ["purchaser_code"]),
        [erp.LOCATION, "coalesce(buyer_name, purchaser_code, '') AS buyer"],
        fractions=f"array({kpi_structs})",
    ).selectExpr("location_code", "buyer", "inline_outer(fractions)")
    return project(
        actuals.join(targets, "kpi_key", "left"),
        f"""{literal(as_of)} AS snapshot_date, location_code, buyer, kpi_key,
        {ratio("above", "below")} AS actual, double(target) AS target,
        above <= target * nullif(below, 0) AS on_target""",
    )
