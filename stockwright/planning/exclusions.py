"""Planning exclusions, set manually or by stored rules evaluated against item cards."""

import re
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Row

from stockwright.functions import erp
from stockwright.functions.sql import literal, is_in
from stockwright.operators.frames import (
    with_columns,
    with_columns_once,
    iter_batches,
    project,
)
from stockwright.planning.cards import with_item_fields
from stockwright.planning.usage import STOCK_KEY
from stockwright.sinks.scratch import checkpoint
from stockwright.sources.settings import get_latest_edits, select_settings

TEXT_FIELDS = (
    "item_no",
    "description",
    "base_uom",
    "vendor_no",
    "item_category_code",
    "inventory_posting_group",
    "purchasing_code",
)
PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")

# Keeps each codegen method small enough to compile, regardless of the number of rules.
RULES_PER_STEP = 40

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_COST_STEP = Decimal("0.0001")
_COST_LIMIT = Decimal(10**11)


def _ascii_lower_expr(field: str) -> str:
    return f"translate(coalesce({field}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _text_predicate(field: str, operator: str, value: str) -> str:
    lowercase_value = value.translate(_ASCII_LOWER)
    match operator:
        case "=" | "!=":
            return f"{field} {operator} {literal(lowercase_value)}"
        case "contains":
            return f"contains({field}, {literal(lowercase_value)})"
        case "starts_with":
            return f"startswith({field}, {literal(lowercase_value)})"
        case "in":
            return is_in(
                field, (token.strip(" ") for token in lowercase_value.split(","))
            )
    return "false"


def _cost_predicate(operator: str, value: str) -> str:
    """Build a predicate that compares ``unit_cost`` with a threshold.

    The threshold is clamped and rounded to the range and scale of costs, which supports values of
    any length without changing the result.
    """
    rounding = {"<": ROUND_CEILING, ">": ROUND_FLOOR}.get(operator)
    if rounding is None or not PLAIN_DECIMAL.fullmatch(value):
        return "false"
    threshold = min(max(Decimal(value), -_COST_LIMIT), _COST_LIMIT).quantize(
        _COST_STEP, rounding
    )
    return f"unit_cost {operator} {literal(threshold)}"


def _rule_predicate(rule: Row) -> str:
    """Compile a user rule into a predicate on a lowercased item card. Invalid rules never match."""
    if rule.field_value is not None and rule.field_name in TEXT_FIELDS:
        return _text_predicate(rule.field_name, rule.operator, rule.field_value)
    if rule.field_value is not None and rule.field_name == "unit_cost":
        return _cost_predicate(rule.operator, rule.field_value)
    return "false"


def _rule_match_expr(rule: Row) -> str:
    rule_struct = f"struct({literal(rule.code)} AS rule_code, string({literal(rule.label)}) AS rule_label)"
    return f"if({_rule_predicate(rule)}, {rule_struct}, NULL)"


def match_exclusion_rules(item_cards: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the items that match an active rule, with the first matching rule's code and label.

    The rules are compiled into the query plan, so each item card is scanned once per batch of rules
    and no join is needed.
    """
    active_rules = select_settings(
        settings, "exclusion_rule", "code", "label", "rule.*"
    ).filter("is_active")
    no_match_expr = "CAST(NULL AS STRUCT<rule_code: STRING, rule_label: STRING>)"
    evaluated = with_columns(item_cards, matched_item="item_no", match=no_match_expr)
    evaluated = with_columns(
        evaluated, **{field: _ascii_lower_expr(field) for field in TEXT_FIELDS}
    )
    for batch_index, rules in enumerate(iter_batches(active_rules.orderBy("code"))):
        if batch_index:
            evaluated = checkpoint(
                evaluated.select("matched_item", "match", "unit_cost", *TEXT_FIELDS)
            )
        for start in range(0, len(rules), RULES_PER_STEP):
            match_exprs = ", ".join(
                map(_rule_match_expr, rules[start : start + RULES_PER_STEP])
            )
            evaluated = with_columns_once(
                evaluated, first_match=f"coalesce(match, {match_exprs})"
            )
            evaluated = evaluated.drop("match").withColumnRenamed(
                "first_match", "match"
            )
    return project(
        evaluated.filter("match IS NOT NULL"), "matched_item AS item_no, match.*"
    )


def distinct_stock_keys(item_ledger: DataFrame) -> DataFrame:
    """Return the distinct item and location pairs in the ledger."""
    return project(item_ledger, f"item_no, {erp.LOCATION}").distinct()


def with_exclusion(
    df: DataFrame, item_cards: DataFrame, edits: DataFrame, settings: DataFrame
) -> DataFrame:
    """Add ``excluded``, ``excluded_by`` and ``reason`` for each item and location.

    Manual exclusions take precedence over rules.
    """
    manual_exclusions = project(
        get_latest_edits(edits, "item_exclusion", "excluded", "notes").filter(
            "excluded"
        ),
        "ref_no AS item_no, location_code, excluded AS by_hand, notes",
    )
    flagged = df.join(manual_exclusions, list(STOCK_KEY), "left")
    return project(
        with_item_fields(
            flagged,
            match_exclusion_rules(item_cards, settings),
            "rule_code, rule_label",
        ),
        f"""{", ".join(df.columns)}, by_hand IS NOT NULL OR rule_code IS NOT NULL AS excluded,
        if(by_hand, 'manual', rule_code) AS excluded_by, if(by_hand, notes, rule_label) AS reason""",
    )
