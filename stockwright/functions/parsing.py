"""Parse numbers, booleans and dates from hand-edited or exported text. Invalid input never raises."""

from stockwright.functions.sql import literal

ASCII_WHITE_SPACE = " \t\n\r\f\v"
NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
TRUE_PATTERN = r"\A(?i:TRUE|YES|1)\z"
YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
YEAR_LAST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"

# Spreadsheet serial dates count days from this epoch; only serials strictly inside the range are parsed.
SERIAL_EPOCH = "DATE '1899-12-30'"
SERIAL_RANGE = (30000, 60000)


def trimmed(text: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"btrim({text}, {literal(ASCII_WHITE_SPACE)})"


def parse_plain_number(text: str) -> str:
    """Parse digits with an optional sign, decimal point, exponent and padding as a double, else null.

    The pattern rejects values that a plain cast would accept, such as ``1d``, ``NaN`` and ``0x1p3``.
    """
    return f"CASE WHEN {text} RLIKE {literal(NUMBER_PATTERN)} THEN try_cast({text} AS DOUBLE) END"


def parse_grouped_number(text: str) -> str:
    """Parse like :func:`parse_plain_number`, allowing commas as thousands separators."""
    return parse_plain_number(f"replace({text}, ',', '')")


def number(text: str) -> str:
    """Parse a number for loading, defaulting to 0 if it is missing or invalid."""
    return f"coalesce({parse_grouped_number(text)}, 0D)"


def flag(text: str) -> str:
    """Parse a boolean: true only for TRUE, YES or 1 (ASCII case-insensitive)."""
    return f"coalesce({text} RLIKE {literal(TRUE_PATTERN)}, false)"


def day(text: str) -> str:
    """Parse a date in year-month-day, month/day/year, day/month/year or spreadsheet serial format.

    Formats are tried in that order, so 03/04/2025 is in March. A time component after a
    ten-character date is ignored. Anything else returns null.
    """
    date_part = f"substr({text}, 1, 10)"
    year_last_pattern = literal(YEAR_LAST_PATTERN)
    month_first, day_first = (
        f"try_cast(regexp_replace({date_part}, {year_last_pattern}, '{replacement}') AS DATE)"
        for replacement in ("$3-$1-$2", "$3-$2-$1")
    )
    serial = f"try_cast({text} AS DOUBLE)"
    low, high = SERIAL_RANGE
    return f"""CASE
        WHEN {date_part} RLIKE {literal(YEAR_FIRST_PATTERN)} THEN try_cast({date_part} AS DATE)
        WHEN {date_part} RLIKE {year_last_pattern} THEN coalesce({month_first}, {day_first})
        WHEN {text} RLIKE {literal(NUMBER_PATTERN)} AND {serial} > {low} AND {serial} < {high}
            THEN date_add({SERIAL_EPOCH}, try_cast({serial} AS INT))
    END"""
