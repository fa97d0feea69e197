"""Recommend whether to stock an item at a location.

Items qualify through frequent demand. A non-returnable or non-cancellable item with few customers
is risky unless a contract covers it. Planner overrides take precedence.
"""

from datetime import date

from pyspark.sql import DataFrame

from stockwright.functions import erp
from stockwright.functions.sql import literal
from stockwright.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.planning.cards import with_item_fields
from stockwright.planning.usage import STOCK_KEY
from stockwright.sources.settings import get_latest_edits

STOCK = "Stock"
REVIEW = "Review"
DO_NOT_STOCK = "Do not stock"
EXCLUDED = "Excluded"

# Usage entry thresholds for the lookback window: about one a month is regular; under three is occasional.
REGULAR_ENTRIES, REPEATED_ENTRIES = 6, 3
MIN_BROAD_BASE_CUSTOMERS = 3

STOCKING_TERM_COLUMNS = (
    "returnable",
    "nncr_flag",
    "customer_contract_flag",
    "drop_ship_only",
    "physical_space_available",
    "stocking_override",
)
_STOCK_OVERRIDE = "lower(trim(stocking_override)) = 'stock'"
_FEW_CUSTOMERS = f"tx_count_mfg = 0 AND customer_count < {MIN_BROAD_BASE_CUSTOMERS}"

WARNINGS = {
    "excluded": "excluded",
    "no item card": "blocked IS NULL",
    "blocked": "blocked OR purchasing_blocked",
    "non-cancellable": "nncr_flag",
    "not returnable": "NOT returnable",
    "customer contract": "customer_contract_flag",
    "drop ship only": "drop_ship_only",
    "no space": "NOT physical_space_available",
    "few customers": _FEW_CUSTOMERS,
    "demand spikes": "outliers_excluded > 0",
}

# The first matching rule determines the recommendation and its reason.
DECISION_RULES = (
    (
        f"excluded AND {_STOCK_OVERRIDE}",
        REVIEW,
        "planner override, but excluded from planning",
    ),
    ("excluded", EXCLUDED, "excluded from planning"),
    (_STOCK_OVERRIDE, STOCK, "planner override"),
    (
        "lower(trim(stocking_override)) = 'do not stock'",
        DO_NOT_STOCK,
        "planner override",
    ),
    ("drop_ship_only", DO_NOT_STOCK, "ships straight from the vendor"),
    ("blocked OR purchasing_blocked", DO_NOT_STOCK, "cannot be bought"),
    (
        "customer_contract_flag AND NOT physical_space_available",
        REVIEW,
        "contract but no space",
    ),
    ("customer_contract_flag", STOCK, "customer contract"),
    ("tx_count = 0", DO_NOT_STOCK, "no recent demand"),
    ("adu = 0", DO_NOT_STOCK, "no net demand"),
    (f"tx_count < {REPEATED_ENTRIES}", DO_NOT_STOCK, "occasional demand"),
    ("blocked IS NULL", REVIEW, "demand but no item card"),
    ("NOT physical_space_available", REVIEW, "demand but no space"),
    (
        f"(nncr_flag OR NOT returnable) AND {_FEW_CUSTOMERS}",
        REVIEW,
        "hard to get rid of",
    ),
    (f"tx_count >= {REGULAR_ENTRIES}", STOCK, "regular demand"),
    ("nncr_flag OR NOT returnable", REVIEW, "thin demand and no way to return"),
    (
        f"returnable OR customer_count >= {MIN_BROAD_BASE_CUSTOMERS}",
        STOCK,
        "repeat demand at low risk",
    ),
    ("true", REVIEW, "thin demand from few customers"),
)


def _get_stocking_terms(edits: DataFrame) -> DataFrame:
    latest_edits = get_latest_edits(edits, "item_supplement", *STOCKING_TERM_COLUMNS)
    return latest_edits.selectExpr("ref_no AS item_no", *STOCKING_TERM_COLUMNS)


def fill_missing_demand(
    demand: DataFrame, item_ledger: DataFrame, edits: DataFrame, as_of: date
) -> DataFrame:
    """Add zero-demand rows for missing item-location pairs that need a recommendation.

    These are pairs with stock on hand, plus every location that ever had an item with a "stock" override
    or a customer contract. If such an item has no ledger entries, it gets one row without a location.
    """
    required_items = _get_stocking_terms(edits).filter(
        f"{_STOCK_OVERRIDE} OR customer_contract_flag"
    )
    balances = aggregate_by(
        item_ledger.filter(f"posting_date <= {literal(as_of)}"),
        ["item_no", erp.LOCATION],
        held="sum(quantity)",
    )
    eligible = with_item_fields(balances, required_items, "true AS is_wanted").filter(
        "held > 0 OR is_wanted"
    )
    unmatched_items = required_items.join(
        balances.select("item_no").distinct(), "item_no", "left_anti"
    )
    keys = project(
        union_by_name([eligible, unmatched_items.select("item_no")]),
        f"item_no, {erp.LOCATION}",
    )
    return demand.join(keys, list(STOCK_KEY), "full").fillna(0)


def with_recommendation(
    plan: DataFrame,
    demand: DataFrame,
    customer_counts: DataFrame,
    cards: DataFrame,
    edits: DataFrame,
) -> DataFrame:
    """Add the recommendation, reason, warnings and bin quantities to a plan with exclusion flags.

    ``bin1_trigger`` is the reorder point and ``bin2_replenish`` is the order quantity. Both are
    0 for an item that is excluded or not to be stocked.
    """
    entry_counts = project(
        demand, "item_no, location_code, tx_count, tx_count_mfg, outliers_excluded"
    )
    enriched = plan.join(entry_counts, list(STOCK_KEY))
    enriched = with_item_fields(enriched, cards, "blocked, purchasing_blocked")
    enriched = with_item_fields(
        enriched, _get_stocking_terms(edits), ", ".join(STOCKING_TERM_COLUMNS)
    )
    enriched = with_item_fields(enriched, customer_counts, "customer_count_12m")
    enriched = with_columns(enriched, customer_count="coalesce(customer_count_12m, 0)")

    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{recommendation}' AS stocking_recommendation, '{reason}' AS stocking_reason)"
        for condition, recommendation, reason in DECISION_RULES
    )
    warnings = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in WARNINGS.items()
    )
    should_replenish = (
        f"NOT excluded AND decision.stocking_recommendation != '{DO_NOT_STOCK}'"
    )
    return project(
        with_columns(enriched, decision=f"CASE {when_clauses} END"),
        f"""{", ".join(plan.columns)}, tx_count, customer_count, decision.*,
        concat_ws('; ', {warnings}) AS stocking_flags,
        if({should_replenish}, reorder_point, 0) AS bin1_trigger,
        if({should_replenish}, min_order_qty, 0) AS bin2_replenish""",
    )
