"""ERP reordering policies and purchase proposals derived from the replenishment plan."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.config import COMPANIES, PLANNING_DEFAULTS, PlanningParameters
from stockwright.functions.sql import amount, as_decimal, decimal_sum, literal, total
from stockwright.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.planning import classes, exclusions, replenishment, usage
from stockwright.planning.cards import resolve_pack_sizes, with_item_fields
from stockwright.planning.worksheet import PlanningInputs
from stockwright.sinks.csv_exports import build_csv_projection, write_exports
from stockwright.sinks.files import SharedPath
from stockwright.sources.settings import get_latest_edits

POLICY_FEED = "ItemPlanning"

# Maps each header in the upload file to its source column.
UPLOAD_LAYOUT = {
    "Item No.": "item_no",
    "Location Code": "location_code",
    "Vendor No.": "vendor_no",
    "Lead Time Calculation": "lead_time_calc",
    "Reordering Policy": "reordering_policy",
    "Lot Accumulation Period": "lot_accumulation_period",
    "Rescheduling Period": "rescheduling_period",
    "Safety Stock Quantity": "safety_stock_qty",
    "Reorder Point": "reorder_point",
    "Reorder Quantity": "reorder_quantity",
    "Maximum Inventory": "maximum_inventory",
}


def reordering_policies(
    inputs: PlanningInputs,
    as_of: date,
    parameters: PlanningParameters = PLANNING_DEFAULTS,
) -> DataFrame:
    """Return the upload columns and ``lead_time_days`` for each eligible item and location.

    Eligibility requires positive net demand, a location, an unblocked item card, no exclusion and no
    "Do not stock" override. Quantities are rounded half up from exact values to two decimal places.
    """
    ledger, item_cards, edits, settings = inputs
    abc = classes.abc_by_location(
        usage.demand_summary(ledger, as_of, parameters), item_cards, parameters
    )
    stock_cover = replenishment.compute_stock_cover(
        abc.filter("used > 0 AND location_code != ''"), item_cards, parameters
    )
    plan = replenishment.with_order_quantity(
        stock_cover, resolve_pack_sizes(item_cards, edits), parameters
    )
    overrides = with_columns(
        get_latest_edits(edits, "item_supplement", "stocking_override"),
        item_no="ref_no",
    )
    plan = with_item_fields(
        with_item_fields(plan, item_cards, "blocked"), overrides, "stocking_override"
    )
    plan = exclusions.with_exclusion(plan, item_cards, edits, settings)
    lookback = parameters.lookback_working_days

    def usage_qty_expr(days_expr: str) -> str:
        half_hundredths = f"used * ({days_expr}) * {200 * lookback.denominator} DIV {lookback.numerator}"
        return amount(f"({half_hundredths} + 1) DIV 2 * 0.01")

    return project(
        plan.filter(
            "NOT (blocked OR excluded OR stocking_override <=> 'Do not stock')"
        ),
        f"""item_no, location_code, coalesce(vendor_no, '') AS vendor_no,
        lead_time_days || 'D' AS lead_time_calc,
        {literal(parameters.default_reorder_policy)} AS reordering_policy,
        {literal(parameters.default_lot_accum_period)} AS lot_accumulation_period,
        {literal(parameters.default_resch_period)} AS rescheduling_period,
        {usage_qty_expr("ss_days")} AS safety_stock_qty,
        {usage_qty_expr("lead_time_days + ss_days")} AS reorder_point,
        {amount("order_quantity")} AS reorder_quantity,
        {amount("reorder_point + reorder_quantity")} AS maximum_inventory, lead_time_days""",
    )


def export_policies(
    policies: DataFrame,
    output_dir: SharedPath,
    as_of: date,
    live_company: str = COMPANIES.live,
) -> None:
    """Publish the upload file for ``as_of``, replacing any existing one only once it is fully written."""
    file_name = f"{POLICY_FEED}_{live_company}_{as_of:%Y%m%d}.csv"
    export_df = policies.selectExpr(
        *build_csv_projection(UPLOAD_LAYOUT), f"{literal(file_name)} AS file_name"
    )
    if errors := write_exports(output_dir, [file_name], lambda _: export_df):
        raise RuntimeError(f"Could not publish {file_name}: {errors[file_name]}")


def propose_purchases(
    policies: DataFrame,
    item_cards: DataFrame,
    item_ledger: DataFrame,
    purchase_lines: DataFrame,
    sales_lines: DataFrame,
    as_of: date,
) -> DataFrame:
    """Propose an order for each policy whose net inventory position is at or below its reorder point.

    The position is on-hand stock plus open purchases minus open sales; drop shipments bypass inventory
    and are excluded. The order is the smallest multiple of the reorder quantity that raises the position
    above the reorder point. It is priced at the vendor's lowest cost in the item's catalog, falling back
    to the item's unit cost. Items blocked for purchasing are skipped.
    """
    open_line_filter = "outstanding_quantity > 0 AND {} IS NOT TRUE"
    stock_flows = [
        with_columns(
            item_ledger.filter(f"posting_date <= {literal(as_of)}"), held="quantity"
        ),
        with_columns(
            purchase_lines.filter(open_line_filter.format("drop_shipment")),
            due_in="outstanding_quantity",
        ),
        with_columns(
            sales_lines.filter(open_line_filter.format("is_drop_ship")),
            due_out="outstanding_quantity",
        ),
    ]
    positions = aggregate_by(
        union_by_name(
            flow.select(*usage.STOCK_KEY, flow.columns[-1]) for flow in stock_flows
        ),
        usage.STOCK_KEY,
        qty_on_hand=total("held"),
        qty_on_purch_order=total("due_in"),
        qty_on_sales_order=f"coalesce({decimal_sum('due_out')}, 0)",
    )
    reorder_candidates = with_columns(
        policies.join(positions, list(usage.STOCK_KEY)),
        net=f"qty_on_hand + qty_on_purch_order - {as_decimal('qty_on_sales_order')}",
    ).filter("net <= reorder_point")
    is_valid_offer = (
        "offer.vendor_no = nullif(vendor_no, '') AND offer.last_direct_cost > 0"
    )
    valid_offers_expr = f"filter(vendor_catalog, offer -> {is_valid_offer})"
    return project(
        with_item_fields(
            reorder_candidates,
            item_cards,
            "unit_cost AS card_cost, vendor_catalog, purchasing_blocked",
        ).filter("purchasing_blocked IS NOT TRUE"),
        f"""item_no, location_code, vendor_no, qty_on_hand, qty_on_purch_order,
        qty_on_sales_order, double(net) AS net_position, reorder_point, reorder_quantity,
        {amount("((reorder_point - net) DIV reorder_quantity + 1) * reorder_quantity")} AS order_qty,
        coalesce(array_min({valid_offers_expr}.last_direct_cost), card_cost) AS unit_cost,
        double(order_qty * unit_cost) AS order_value,
        date_add({literal(as_of)}, lead_time_days) AS expected_receipt_date""",
    )
