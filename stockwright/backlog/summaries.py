"""Backlog aggregations by order, budget group and item."""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.backlog.lines import (
    IN_PRODUCTION,
    IN_STOCK,
    NEEDS_PO,
    ON_ASSEMBLY,
    ON_PO,
    ORDER,
)
from stockwright.backlog.supply import SUPPLY_KEY
from stockwright.functions.sql import decimal_net, decimal_sum, literal, is_in, total
from stockwright.operators.frames import with_columns, project, aggregate_by
from stockwright.operators.joins import lookup_join
from stockwright.sources.settings import budget_map, with_budget_group


def _sum_amount_for_statuses(*statuses: str) -> str:
    return total("outstanding_amount", where=is_in("status", statuses))


def compute_order_totals(
    lines: DataFrame, as_of: date, **extra_aggregations: str
) -> DataFrame:
    """Aggregate lines to one row per order, taking the customer and location from its first line."""
    orders = aggregate_by(
        lines,
        ORDER,
        first_line="min_by(struct(customer_no, location_code), line_no)",
        line_count="count(*)",
        total_amount=total("outstanding_amount"),
        in_stock_amount=_sum_amount_for_statuses(IN_STOCK),
        on_po_amount=_sum_amount_for_statuses(ON_PO),
        needs_po_amount=_sum_amount_for_statuses(NEEDS_PO),
        in_work_amount=_sum_amount_for_statuses(ON_ASSEMBLY, IN_PRODUCTION),
        earliest_ship="min(shipment_date)",
        latest_ship="max(shipment_date)",
        locations="collect_set(nullif(location_code, ''))",
        **extra_aggregations,
    )
    return project(
        orders,
        f"""source_system, document_no, first_line.*,
        * EXCEPT (source_system, document_no, first_line, locations),
        coalesce(earliest_ship != latest_ship, false) AS mixed_ship_dates,
        greatest(datediff({literal(as_of)}, earliest_ship), 0) AS days_late,
        array_join(sort_array(locations), ',') AS location_codes""",
    )


def build_order_summary(
    lines: DataFrame, headers: DataFrame, settings: DataFrame, as_of: date
) -> DataFrame:
    """Build the review grid by joining :func:`compute_order_totals` to order headers and budget groups."""
    orders = compute_order_totals(lines, as_of).join(headers, list(ORDER), "left")
    leading_columns = (
        "source_system, document_no, customer_no, salesperson, order_date, budget_group"
    )
    return project(
        lookup_join(orders, budget_map(settings), ["location_code"]),
        f"{leading_columns}, * EXCEPT ({leading_columns}, location_code)",
    )


def aggregate_by_budget_group(
    lines: DataFrame, settings: DataFrame, as_of: date
) -> DataFrame:
    """Sum open and overdue amounts by budget group and status, using each line's ship-from location."""
    return aggregate_by(
        with_budget_group(lines, settings),
        ["budget_group", "status"],
        line_count="count(*)",
        order_count="count(DISTINCT source_system, document_no)",
        outstanding_amount=total("outstanding_amount"),
        late_amount=total(
            "outstanding_amount", where=f"shipment_date < {literal(as_of)}"
        ),
    )


def compute_shortages(lines: DataFrame, purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute the demand not covered by stock or open purchase orders, per item and location.

    Quantities are netted as decimals, so the shortage is exactly 0 when supply equals demand.
    """
    demand = aggregate_by(
        lines.filter("item_no != ''"),
        SUPPLY_KEY,
        total_demand=decimal_sum("outstanding_quantity"),
        qty_on_hand="max(qty_on_hand)",
    )
    supply = aggregate_by(
        purchases.distinct(),
        SUPPLY_KEY,
        total_po=decimal_sum("incoming"),
        next_due="min(struct(po_due_date IS NULL AS undated, po_due_date, po_number))",
    )
    return project(
        with_columns(
            demand.join(supply, list(SUPPLY_KEY), "left"),
            total_po="coalesce(total_po, 0)",
        ),
        f"""source_system, item_no, location_code, total_demand, qty_on_hand, total_po,
        greatest({decimal_net("total_demand", "-qty_on_hand", "-total_po")}, 0) AS shortage,
        next_due.po_number, next_due.po_due_date,
        coalesce(next_due.po_due_date < {literal(as_of)}, false) AS po_late""",
    )


def compute_purchase_due_dates(
    lines: DataFrame, purchases: DataFrame, as_of: date
) -> DataFrame:
    """Compute the earliest and latest due dates of the required POs for each order with lines on PO.

    A line's net requirement is its outstanding quantity less on-hand stock. It is covered once the
    cumulative receipts for its item and location, ordered by due date, reach that quantity. Like
    stock, receipts are not allocated across lines. A line is at risk if POs with a due date never
    cover it, if a required PO is overdue, or if the last required PO is due after its shipment date.
    """
    daily_receipts = aggregate_by(
        purchases.distinct().filter("po_due_date IS NOT NULL"),
        [*SUPPLY_KEY, "po_due_date AS due"],
        incoming=decimal_sum("incoming"),
    )
    cumulative_receipts = decimal_sum(
        "incoming", f"OVER (PARTITION BY {', '.join(SUPPLY_KEY)} ORDER BY due)"
    )
    schedules = aggregate_by(
        with_columns(daily_receipts, arrived=cumulative_receipts),
        SUPPLY_KEY,
        schedule="sort_array(collect_list(struct(due, arrived)))",
    )
    net_requirement = decimal_net("outstanding_quantity", "-greatest(qty_on_hand, 0)")
    lines_on_po = project(
        with_columns(
            lookup_join(lines.filter(f"status = '{ON_PO}'"), schedules, SUPPLY_KEY),
            need=net_requirement,
        ),
        """*, get(schedule, 0).due AS first_due,
        get(filter(schedule, day -> day.arrived >= need), 0).due AS covered_on""",
    )
    is_overdue = f"first_due < {literal(as_of)}"
    is_at_risk = f"covered_on IS NULL OR {is_overdue} OR covered_on > shipment_date"
    return aggregate_by(
        lines_on_po,
        ORDER,
        lines_on_po="count(*)",
        on_po_amount=total("outstanding_amount"),
        earliest_po_due="min(first_due)",
        latest_po_due="max(coalesce(covered_on, array_max(schedule.due)))",
        lines_po_late=f"count_if({is_overdue})",
        lines_uncovered="count_if(covered_on IS NULL)",
        at_risk_amount=total("outstanding_amount", where=is_at_risk),
    )
