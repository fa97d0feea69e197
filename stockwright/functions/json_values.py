"""Parsers for API record fields, which may be padded, of the wrong type, null or missing."""

from stockwright.functions import parsing
from stockwright.functions.sql import literal

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def code(field: str) -> str:
    """Cast a field to a trimmed string, defaulting to an empty string if null or missing."""
    return f"coalesce({parsing.trimmed(f'string({field})')}, '')"


def number(field: str) -> str:
    """Parse a JSON number or numeric string, defaulting to 0 for any other value."""
    return f"coalesce({parsing.parse_plain_number(f'string({field})')}, 0D)"


def day(field: str) -> str:
    """Parse a leading YYYY-MM-DD date, yielding null if it is missing or invalid."""
    starts_with_date = f"{field} RLIKE {literal(ISO_DATE_PATTERN)}"
    return f"CASE WHEN {starts_with_date} THEN try_cast(substr({field}, 1, 10) AS DATE) END"


def is_json_boolean(variant: str, value: bool) -> str:
    """Check whether a variant field equals the given JSON boolean; strings like "true" do not match."""
    return f"(to_json({variant}) <=> '{str(value).lower()}')"


def as_integer(variant: str) -> str:
    """Cast a variant field to BIGINT if it is a JSON integer, yielding null otherwise."""
    return f"CASE schema_of_variant({variant}) WHEN 'BIGINT' THEN try_cast({variant} AS BIGINT) END"
