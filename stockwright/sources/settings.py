"""User-maintained app settings and the current state derived from user edits."""

from pyspark.sql import DataFrame

from stockwright.functions.sql import literal
from stockwright.operators.frames import with_columns
from stockwright.operators.joins import lookup_join
from stockwright.operators.upserts import deduplicate_keep_last

SUBJECT_KEY = ("kind", "ref_no", "location_code")
EDIT_ORDER = ("updated_at", "edit_id")
UNMAPPED = "Unmapped"


def select_settings(settings: DataFrame, kind: str, *projection: str) -> DataFrame:
    """Select the settings of one kind. ``code`` is unique within a kind."""
    return settings.filter(f"kind = {literal(kind)}").selectExpr(*projection)


def budget_map(settings: DataFrame) -> DataFrame:
    """Return the mapping from ``location_code`` to ``budget_group``."""
    return select_settings(
        settings, "budget_map", "code AS location_code", "budget_group"
    )


def with_budget_group(df: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``budget_group``, defaulting to ``UNMAPPED`` so unmapped locations still appear in totals."""
    joined = lookup_join(df, budget_map(settings), ["location_code"])
    return with_columns(
        joined, budget_group=f"coalesce(budget_group, {literal(UNMAPPED)})"
    )


def flatten_edits(edits: DataFrame) -> DataFrame:
    """Flatten ``supplement`` and normalize the subject key. Only exclusions are keyed by location."""
    return edits.selectExpr(
        "kind",
        "ref_no",
        "if(kind = 'item_exclusion', coalesce(location_code, ''), '') AS location_code",
        "* EXCEPT (kind, ref_no, location_code, supplement)",
        "supplement.*",
    )


def get_latest_edits(edits: DataFrame, kind: str, *projection: str) -> DataFrame:
    """Return the latest edit per ``ref_no`` and ``location_code``, with the given columns."""
    flattened = flatten_edits(edits.filter(f"kind = {literal(kind)}"))
    keys = ["ref_no", "location_code"]
    return deduplicate_keep_last(
        flattened.selectExpr(*keys, *EDIT_ORDER, *projection), keys, EDIT_ORDER
    )
