"""Escaped SQL literals and helpers for building SQL expression strings."""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quotes and backslashes would end the literal, and "$" would start a variable substitution.
_NEEDS_ESCAPE = re.compile(r"[\\'$\x00-\x1f\ufeff\uffff]")


def literal(value) -> str:
    """Convert a Python value to a SQL literal. Strings are escaped, so untrusted input is safe."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + _NEEDS_ESCAPE.sub(lambda m: f"\\u{ord(m[0]):04x}", value) + "'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case int():
            return str(value)
        case float() | Decimal():
            return f"{Decimal(str(value)):f}"
    raise TypeError(f"No SQL literal for {value!r}")


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def split_expressions(expressions: str) -> list[str]:
    """Split an expression list on commas, ignoring those inside parentheses or quotes."""
    items, start, depth = [], 0, 0
    for token in re.finditer(r"'[^']*'|`[^`]*`|[(),]", expressions):
        depth += (token[0] == "(") - (token[0] == ")")
        if token[0] == "," and depth == 0:
            items.append(expressions[start : token.start()])
            start = token.end()
    return [*items, expressions[start:]]


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns for use in ``agg``."""
    return [F.expr(expression) for expression in expressions]


def is_in(value: str, options: Iterable) -> str:
    """Build an IN predicate, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def choose(value: str, mapping: Mapping, otherwise: str = "NULL") -> str:
    """Build a CASE that maps ``value`` to a constant, falling back to the expression ``otherwise``."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END" if branches else otherwise


def total(value: str, where: str | None = None) -> str:
    """Sum an amount or quantity exactly, treating nulls and empty sums as 0."""
    sum_expr = f"sum(CASE WHEN {where} THEN {value} END)" if where else f"sum({value})"
    return amount(f"coalesce({sum_expr}, 0)")


def amount(value: str) -> str:
    """Cast a value to the decimal type used for all aggregated amounts and quantities."""
    return f"CAST({value} AS DECIMAL(25, 2))"


def as_decimal(value: str) -> str:
    """Cast a double parsed from text back to a decimal of scale 14. Raises at magnitudes of 1e24 or more."""
    overflow_error = f"raise_error({value} || ' is too large to be summed exactly')"
    return (
        f"if(abs({value}) >= 1e24, {overflow_error}, CAST({value} AS DECIMAL(38, 14)))"
    )


def decimal_sum(value: str, window: str = "") -> str:
    """Sum doubles parsed from text over a group or a ``window``, returning a double.

    Uses decimal arithmetic, so 0.1 + 0.2 - 0.3 is 0. Any residual beyond the decimal's range or
    scale is summed as a double so that it is not lost.
    """
    decimal_value = f"try_cast({value} AS DECIMAL(28, 14))"
    residual = f"{value} - coalesce(double({decimal_value}), 0)"
    return f"(coalesce(double(sum({decimal_value}) {window}), 0) + sum({residual}) {window})"


def decimal_net(*terms: str) -> str:
    """Sum a few doubles within a row, using the same arithmetic as :func:`decimal_sum`."""
    decimal_terms = [
        f"coalesce(try_cast({term} AS DECIMAL(28, 14)), 0)" for term in terms
    ]
    residuals = (
        f"({term} - double({decimal_term}))"
        for term, decimal_term in zip(terms, decimal_terms)
    )
    return f"(double({' + '.join(decimal_terms)}) + {' + '.join(residuals)})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def to_fraction(number: float) -> Fraction:
    """Convert a setting such as 0.95 to its exact decimal fraction rather than its binary approximation."""
    return Fraction(str(number))


def compare_scaled(left: str, operator: str, factor: Fraction, right: str = "1") -> str:
    """Build ``left <operator> factor * right`` for decimals, cross-multiplying to avoid rounding."""
    return f"({left}) * {factor.denominator} {operator} ({right}) * {factor.numerator}"
