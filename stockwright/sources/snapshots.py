"""Parse export file names and rank snapshots to decide which one to load."""

from pyspark.sql import DataFrame

from stockwright.functions.sql import choose, literal, is_in
from stockwright.operators.frames import with_columns_once

PRIMARY, FALLBACK = FOLDERS = ("api", "sql")

EXPORT_NAME_PATTERN = (
    r"\A[A-Za-z0-9]+_[A-Za-z0-9]+_(?!0000)([0-9]{4})(_?)([0-9]{2})\2([0-9]{2})\.csv\z"
)
FORMER_FEED_NAMES = {"ReturnShipments": "ReturnReceipts"}


def feed_name_expr(file_name: str) -> str:
    """Build a SQL expression for a file name's feed prefix, mapping legacy names to current ones."""
    feed = f"substring_index({file_name}, '_', 1)"
    return choose(feed, FORMER_FEED_NAMES, feed)


def parse_file_names(files: DataFrame) -> DataFrame:
    """Add ``feed``, ``company`` and ``stamp`` for files named FEED_COMPANY_STAMP.csv.

    These columns are null for anything else, such as incomplete ``.partial`` files, invalid dates and
    files outside the two export folders.
    """
    pattern = literal(EXPORT_NAME_PATTERN)
    dated_files = with_columns_once(
        files,
        stamp=f"""CASE WHEN {is_in("folder", FOLDERS)} AND file_name RLIKE {pattern}
            THEN try_cast(regexp_replace(file_name, {pattern}, '$1-$3-$4') AS DATE)
        END""",
    )
    return dated_files.selectExpr(
        "*",
        f"if(stamp IS NULL, NULL, {feed_name_expr('file_name')}) AS feed",
        "if(stamp IS NULL, NULL, split_part(file_name, '_', 2)) AS company",
    )


def rank_snapshots(files: DataFrame) -> DataFrame:
    """Parse the file names and add a ``preference`` rank within each feed and company.

    Exports in the primary folder rank first even if older, then by ``stamp`` descending.
    """
    return parse_file_names(files).selectExpr(
        "*",
        f"""if(stamp IS NULL, NULL, dense_rank() OVER (
            PARTITION BY feed, company
            ORDER BY folder != {literal(PRIMARY)}, stamp DESC, file_name DESC
        )) AS preference""",
    )
