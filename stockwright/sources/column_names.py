"""Resolve column names that vary between exports."""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from stockwright.functions.sql import quote_identifier, literal

NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]"


def normalize_name(name: str) -> str:
    """Keep only ASCII letters and digits and lowercase them, so ``Item No.`` matches ``item_no``."""
    return re.sub(NON_ALPHANUMERIC_PATTERN, "", name).lower()


def normalize_name_expr(expr: str) -> str:
    """Return the SQL expression equivalent of :func:`normalize_name`."""
    return f"lower(regexp_replace({expr}, {literal(NON_ALPHANUMERIC_PATTERN)}, ''))"


def find_column(
    available: Sequence[str], aliases: Sequence[str], loose: bool = True
) -> str | None:
    """Find the column whose normalized name equals an alias; if ``loose``, fall back to a substring match."""
    matches = [
        (normalize_name(name) != normalize_name(alias), priority, position, name)
        for priority, alias in enumerate(aliases)
        for position, name in enumerate(available)
        if normalize_name(alias)
        in (normalize_name(name) if loose else [normalize_name(name)])
    ]
    return min(matches)[-1] if matches else None


def require_columns(required: Iterable[str], available: Sequence[str]) -> None:
    """Raise ``ValueError`` if required columns are missing, listing them and the available columns."""
    if missing := [name for name in required if name not in available]:
        raise ValueError(
            f"Missing required columns {missing}; available columns: {available}"
        )


def conform_columns(
    df: DataFrame,
    column_aliases: Mapping[str, Sequence[str]],
    defaults: Mapping[str, str] | None = None,
    exact: Collection[str] = (),
) -> DataFrame:
    """Select columns under their canonical names, matching each by that name or one of its aliases.

    A missing column uses its expression in ``defaults``; columns without a default are required.
    Columns in ``exact`` skip substring matching, so Quantity does not match Invoiced Quantity.
    """
    defaults = defaults or {}
    available = df.columns
    resolved = {
        name: find_column(available, [name, *aliases], loose=name not in exact)
        for name, aliases in column_aliases.items()
    }
    require_columns(
        (name for name in resolved if not resolved[name] and name not in defaults),
        available,
    )
    exprs = {
        name: quote_identifier(source) if source else defaults[name]
        for name, source in resolved.items()
    }
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))
