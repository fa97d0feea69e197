"""Planner reviews of open orders: latest decisions, audit trail and review queue.

Reviews are stored separately from the backlog, keyed by order number, so they survive its daily overwrite.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockwright.backlog.lines import ORDER
from stockwright.functions.sql import literal, total
from stockwright.operators.frames import project, aggregate_by
from stockwright.operators.ordered import with_lag, with_running_total
from stockwright.sources.settings import EDIT_ORDER, get_latest_edits

REVIEW_FIELDS = ("ship_this_month", "material_ordered", "reviewed_ship_date", "notes")
REVIEW_VALID_DAYS = 14


def compute_order_amounts(lines: DataFrame) -> DataFrame:
    """Return each order's outstanding amount and the location of its first line."""
    return aggregate_by(
        lines,
        ORDER,
        total_amount=total("outstanding_amount"),
        location_code="min_by(location_code, line_no)",
    )


def with_latest_review(orders: DataFrame, edits: DataFrame) -> DataFrame:
    """Join each order to its latest review. ``answer`` indicates whether it ships this month."""
    reviews = project(
        get_latest_edits(edits, "order_review", "updated_by", *REVIEW_FIELDS),
        f"""ref_no AS document_no, {", ".join(REVIEW_FIELDS)}, updated_by AS reviewed_by,
        updated_at AS reviewed_at""",
    )
    yes_pattern, no_pattern = (
        literal(rf"\A *(?i:{word}) *\z") for word in ("yes", "no")
    )
    return project(
        orders.join(reviews, "document_no", "left"),
        f"""{", ".join(orders.columns)},
        CASE
            WHEN ship_this_month RLIKE {yes_pattern} THEN 'Yes'
            WHEN ship_this_month RLIKE {no_pattern} THEN 'No'
            ELSE 'Unreviewed'
        END AS answer,
        material_ordered, reviewed_ship_date, notes, reviewed_by, reviewed_at""",
    )


def build_change_audit(edits: DataFrame) -> DataFrame:
    """Return one row per changed field, comparing each edit with the order's previous edit."""
    state_fields = ", ".join(f"string({name}) AS {name}" for name in REVIEW_FIELDS)
    review_edits = project(
        edits.filter("kind = 'order_review'"),
        f"edit_id, ref_no, updated_at, updated_by, struct({state_fields}) AS state",
    )
    stack_args = ", ".join(
        f"'{name}', previous.{name}, state.{name}" for name in REVIEW_FIELDS
    )
    unpivoted_edits = with_lag(
        review_edits.distinct(), ["ref_no"], EDIT_ORDER, "state"
    ).selectExpr(
        "*",
        f"stack({len(REVIEW_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
    )
    return project(
        unpivoted_edits.filter("NOT old_value <=> new_value"),
        """edit_id, field, ref_no AS document_no, old_value, new_value, updated_by AS changed_by,
        updated_at AS changed_at""",
    )


def build_review_queue(orders: DataFrame, edits: DataFrame, as_of: date) -> DataFrame:
    """Rank all open orders by review priority and list the reasons.

    Each matching rule adds points. The total is weighted by the log of the outstanding amount, so
    value counts without one large order outranking every small overdue one. Orders with a recent
    decision whose reviewed ship date has not passed need no review and rank below all that do.
    """
    as_of_sql = literal(as_of)
    is_stale = f"reviewed_at < {literal(as_of - timedelta(days=REVIEW_VALID_DAYS))}"
    scoring_rules = {
        "unreviewed": ("answer = 'Unreviewed'", "30"),
        "reviewed date passed": (f"reviewed_ship_date < {as_of_sql}", "25"),
        "stale review": (f"answer != 'Unreviewed' AND {is_stale}", "15"),
        "overdue": ("days_late > 0", "20 + least(days_late, 60) / 3"),
        "due this month": (
            f"earliest_ship BETWEEN {as_of_sql} AND last_day({as_of_sql})",
            "15",
        ),
        "needs purchase order": (
            "needs_po_amount > 0 AND NOT lower(trim(material_ordered)) <=> 'yes'",
            "20",
        ),
        "mixed ship dates": ("mixed_ship_dates", "5"),
    }
    base_score = " + ".join(
        f"if({condition}, {points}, 0)" for condition, points in scoring_rules.values()
    )
    reason_labels = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, (condition, _) in scoring_rules.items()
    )
    scored_orders = project(
        with_latest_review(orders, edits),
        f"""source_system, document_no, customer_no, total_amount, needs_po_amount, earliest_ship,
        days_late, answer, reviewed_at,
        (answer = 'Unreviewed' OR {is_stale} OR reviewed_ship_date < {as_of_sql}) <=> true
            AS needs_review,
        round(({base_score}) * log10(10 + greatest(total_amount, 0)), 2) AS priority_score,
        concat_ws('; ', {reason_labels}) AS reasons""",
    )
    sort_keys = ["NOT needs_review", "-priority_score", "-total_amount", *ORDER]
    return project(
        with_running_total(scored_orders, [], sort_keys, "total_amount"),
        f"position AS priority_rank, {', '.join(scored_orders.columns)}",
    )
