"""Safety stock, reorder points, order quantities, inventory aging and overstock detection."""

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame

from stockwright.config import PLANNING_DEFAULTS, PlanningParameters
from stockwright.functions import erp
from stockwright.functions.sql import (
    choose,
    compare_scaled,
    to_fraction,
    literal,
    is_in,
    ratio,
    total,
)
from stockwright.operators.frames import with_columns, project, aggregate_by
from stockwright.operators.joins import lookup_join
from stockwright.planning.cards import with_item_fields
from stockwright.planning.usage import STOCK_KEY, daily_rate_expr
from stockwright.sources.settings import select_settings

CLASS_PAIRS = [abc + xyz for abc in "ABC" for xyz in "XYZ"]


def compute_stock_cover(
    abc: DataFrame, cards: DataFrame, parameters: PlanningParameters = PLANNING_DEFAULTS
) -> DataFrame:
    """Add lead time, order frequency and safety stock based on days of supply."""
    p = parameters
    order_freq_days = {"A": p.order_freq_a, "B": p.order_freq_b, "C": p.order_freq_c}
    ss_days = {"A": p.ss_days_a, "B": p.ss_days_b, "C": p.ss_days_c}
    return project(
        with_item_fields(abc, cards, "vendor_no, lead_time_calc"),
        f"""* EXCEPT (lead_time_calc), {daily_rate_expr("used", p)} AS adu,
        coalesce({erp.lead_time_days("lead_time_calc")}, {p.default_lead_time_days})
            AS lead_time_days,
        {choose("abc_class", order_freq_days)} AS order_freq_days, {choose("abc_class", ss_days)} AS ss_days,
        adu * ss_days AS safety_stock""",
    )


def with_order_quantity(
    cover: DataFrame,
    pack_sizes: DataFrame,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Add ``pack_size`` and the exact ``order_quantity``.

    An order covers one cycle, rounded up to whole packs. Decimal arithmetic avoids floating-point
    error, which could turn exactly three packs into 3.0000000001 and round up to four.
    """
    days = parameters.lookback_working_days
    scaled_min_qty = f"{literal(parameters.min_order_qty_floor)} * {days.numerator}L"
    scaled_qty = (
        f"greatest(used * order_freq_days * {days.denominator}, {scaled_min_qty})"
    )
    scaled_pack = f"(pack_size * {days.numerator})"
    df = with_columns(
        with_item_fields(cover, pack_sizes, "pack_size"),
        pack_size="coalesce(pack_size, 1)",
    )
    return with_columns(
        df,
        order_quantity=f"pack_size * (({scaled_qty} + {scaled_pack} - 0.01) DIV {scaled_pack})",
    )


def replenishment_plan(
    cover: DataFrame,
    pack_sizes: DataFrame,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Compute the reorder point, order quantities and bin system per item and location."""
    days = parameters.lookback_working_days
    is_one_bin = compare_scaled(
        "used", "<=", to_fraction(parameters.one_bin_adu_threshold) * days
    )
    return project(
        with_order_quantity(cover, pack_sizes, parameters),
        f"""item_no, location_code, abc_class, adu, vendor_no, lead_time_days, order_freq_days,
        ss_days, pack_size, safety_stock, adu * lead_time_days + safety_stock AS reorder_point,
        double(order_quantity) AS min_order_qty, reorder_point + min_order_qty AS max_order_qty,
        if({is_one_bin}, '1-bin', '2-bin') AS system_type""",
    )


def compute_safety_stock(
    cover: DataFrame,
    xyz: DataFrame,
    settings: DataFrame,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Compute safety stock with each ABC/XYZ pair's configured method: days of supply or statistical.

    There are only nine pairs, so their settings and normal quantiles are inlined as literals.
    """
    service_levels = select_settings(
        settings, "service_level", "code", "amount", "label"
    )
    service_level_rows = service_levels.filter(is_in("code", CLASS_PAIRS)).collect()
    default = parameters.default_service_level
    targets = {
        row.code: float(row.amount)
        for row in service_level_rows
        if 0 < (row.amount or 0) < 1
    }
    quantiles = {
        row.code: NormalDist().inv_cdf(targets.get(row.code, default))
        for row in service_level_rows
        if row.label == "statistical"
    }
    classified = with_columns(
        lookup_join(cover, xyz, STOCK_KEY),
        xyz_class="coalesce(xyz_class, 'Z')",
        monthly_std="coalesce(monthly_std, 0)",
    )
    class_pair = "abc_class || xyz_class"
    return project(
        with_columns(classified, z=f"double({choose(class_pair, quantiles)})"),
        f"""item_no, location_code, abc_class, xyz_class,
        double({choose(class_pair, targets, literal(default))}) AS target_service_level,
        if(z IS NULL, 'days', 'statistical') AS ss_method, lead_time_days,
        if(z IS NULL, safety_stock, greatest(0D, z * monthly_std * sqrt(lead_time_days / 30)))
            AS safety_stock""",
    )


def aging_and_overstock(
    item_ledger: DataFrame,
    demand: DataFrame,
    cards: DataFrame,
    as_of: date,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Return stock on hand with its days since last movement, years of supply and value."""
    stock = aggregate_by(
        item_ledger.filter(f"posting_date <= {literal(as_of)}"),
        ["item_no", erp.LOCATION],
        qty_on_hand=total("quantity"),
        date_last_movement="max(posting_date)",
    )
    usage = project(demand, "item_no, location_code, total_qty_used")
    on_hand = with_columns(
        stock.filter("qty_on_hand > 0").join(usage, list(STOCK_KEY), "left"),
        used="greatest(total_qty_used, 0)",
    )
    lookbacks_per_year = parameters.working_days_year / parameters.lookback_working_days
    overstock_factor = (
        to_fraction(parameters.aging_overstock_multiplier) * lookbacks_per_year
    )
    return project(
        with_item_fields(on_hand, cards, "unit_cost"),
        f"""item_no, location_code, qty_on_hand, date_last_movement,
        datediff({literal(as_of)}, date_last_movement) AS days_since_last_movement,
        days_since_last_movement >= {parameters.aging_no_movement_days} AS aging_flag,
        {daily_rate_expr("used", parameters)} * {parameters.working_days_year} AS annual_usage,
        {compare_scaled("qty_on_hand", ">", overstock_factor, "used")} AS overstock_flag,
        {ratio("qty_on_hand", "annual_usage")} AS overstock_ratio,
        double(qty_on_hand * unit_cost) AS stock_value""",
    )
