"""ERP codes and SQL expressions for interpreting ERP documents."""

from stockwright.functions.sql import choose, literal

# The ERP's item ledger entry types.
ENTRY_TYPE_LABELS = {
    0: "Purchase",
    1: "Sale",
    2: "Positive Adjmt.",
    3: "Negative Adjmt.",
    4: "Transfer",
    5: "Consumption",
    6: "Output",
    7: "Assembly Consumption",
    8: "Assembly Output",
}
IS_PURCHASE = "entry_type = 0"
IS_SALE = "entry_type = 1"
IS_CONSUMPTION = "entry_type IN (5, 7)"
IS_OUTPUT = "entry_type IN (6, 8)"
IS_USAGE = "entry_type IN (1, 5, 7)"

IS_ORDER = "document_type = 1"
IS_INVOICE = "document_type = 2"
IS_ITEM_LINE = "line_type = 2"

# Treat null and empty location codes as the same location.
LOCATION = "coalesce(location_code, '') AS location_code"

LEAD_TIME_PATTERN = r"\A *([0-9]{1,3})([DWMdwm]) *\z"
LEAD_TIME_UNIT_DAYS = {"D": 1, "W": 7, "M": 30}


def entry_type_label(entry_type: str = "entry_type") -> str:
    """Map an entry type code to its label; unrecognized values pass through as strings."""
    string_expr = f"string({entry_type})"
    return choose(
        string_expr,
        {str(code): label for code, label in ENTRY_TYPE_LABELS.items()},
        string_expr,
    )


def promised_date() -> str:
    """Return a purchase header's expected receipt date, falling back to the requested date.

    Dates before the order date are ignored as placeholders (the ERP's null sentinel is 1753-01-01).
    """
    return """CASE
        WHEN expected_receipt_date >= order_date THEN expected_receipt_date
        WHEN requested_receipt_date >= order_date THEN requested_receipt_date
    END"""


def lead_time_days(formula: str) -> str:
    """Convert a date formula such as 10D, 2W or 1M to days; free text and zero yield null."""
    count, unit = (
        f"regexp_extract({formula}, {literal(LEAD_TIME_PATTERN)}, {i})" for i in (1, 2)
    )
    return f"nullif(try_cast({count} AS INT), 0) * {choose(f'upper({unit})', LEAD_TIME_UNIT_DAYS)}"
