"""Profiling and data quality checks on landed exports, for troubleshooting loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockwright.functions import parsing
from stockwright.functions.sql import literal, is_in
from stockwright.loading.feeds import ITEMS, VALUE_ENTRIES, Field
from stockwright.loading.records import read_fields
from stockwright.operators.frames import with_columns_once, project, aggregate_by
from stockwright.sources.csv_records import split_record_expr, column_names
from stockwright.sources.landing import Landing
from stockwright.sources.snapshots import rank_snapshots

FILE_KEY = ("folder", "file_name")

_ROLLUP_KEYS = ("postingdate", "itemno", "locationcode", "entrytype")
REQUIRED_COLUMNS = {
    "ILE": (*_ROLLUP_KEYS, "quantity"),
    "ValueEntry": (*_ROLLUP_KEYS, "costamountactual"),
}
AUDITED_ITEM_FIELDS = (
    "description",
    "baseunitofmeasure",
    "vendorno",
    "leadtimecalculation",
    "itemcategorycode",
    "unitcost",
)
PURCHASE_SPELLINGS = ("Purchase", "purchase", "0")


def summarize_files(export_rows_df: DataFrame) -> DataFrame:
    """List each landed file with its record count and whether it is selected for loading."""
    files_df = aggregate_by(export_rows_df, FILE_KEY, record_count="count(*)")
    return project(
        rank_snapshots(files_df),
        "folder, file_name, feed, company, stamp, preference <=> 1 AS chosen, record_count",
    )


def profile_columns(export_rows_df: DataFrame) -> DataFrame:
    """Count the values per file and column that are empty or parse as a number, true flag or date.

    Values are aggregated by position, and each distinct header is parsed once for the column names.
    """
    layout_keys = [*FILE_KEY, "header_id"]
    records_df = with_columns_once(export_rows_df, header_id="xxhash64(header)")
    cells_df = records_df.selectExpr(
        *layout_keys, f"posexplode({split_record_expr('record')}) AS (position, cell)"
    )
    non_empty_df = with_columns_once(cells_df, text=parsing.trimmed("cell")).filter(
        "text != ''"
    )
    # Cheap prechecks skip the regexes for most values: numbers and dates start below ":" in ASCII.
    parsed_df = with_columns_once(
        non_empty_df,
        number=f"if(text < ':', {parsing.parse_grouped_number('text')}, NULL)",
    )
    may_be_date = f"if(number IS NULL, text < ':', number > {parsing.SERIAL_RANGE[0]})"
    counts_df = aggregate_by(
        parsed_df,
        [*layout_keys, "position"],
        filled="count(*)",
        numbers="count(number)",
        flags=f"count_if(octet_length(text) <= 4 AND {parsing.flag('text')})",
        dates=f"count(if({may_be_date}, {parsing.day('text')}, NULL))",
    )
    headers_df = aggregate_by(export_rows_df, [*FILE_KEY, "header"], records="count(*)")
    layouts_df = with_columns_once(
        headers_df, header_id="xxhash64(header)", names=column_names("header")
    )
    columns_df = layouts_df.selectExpr(
        "*", "posexplode(names) AS (position, column_name)"
    ).filter("position = size(names) - array_position(reverse(names), column_name)")
    return aggregate_by(
        columns_df.join(counts_df, [*layout_keys, "position"], "left"),
        [*FILE_KEY, "column_name"],
        record_count="sum(records)",
        empty_count="sum(records - coalesce(filled, 0))",
        number_count="sum(coalesce(numbers, 0))",
        true_count="sum(coalesce(flags, 0))",
        date_count="sum(coalesce(dates, 0))",
    )


def check_required_columns(export_rows_df: DataFrame) -> DataFrame:
    """Match the columns required by the rollups against each ledger and value export's header."""
    feed_predicates = {
        feed: f"startswith(file_name, '{feed}_')" for feed in REQUIRED_COLUMNS
    }
    when_clauses = " ".join(
        f"WHEN {feed_predicates[feed]} THEN array({', '.join(map(literal, names))})"
        for feed, names in REQUIRED_COLUMNS.items()
    )
    ledgers_df = export_rows_df.filter(" OR ".join(feed_predicates.values()))
    headers_df = aggregate_by(
        ledgers_df, [*FILE_KEY, "header"], first_row="min(row_no)"
    )
    files_df = aggregate_by(headers_df, FILE_KEY, header="min_by(header, first_row)")
    required_df = with_columns_once(files_df, names=column_names("header")).selectExpr(
        *FILE_KEY, "names", f"explode(CASE {when_clauses} END) AS required_name"
    )
    matched_df = with_columns_once(
        required_df,
        matched_name="""if(
            array_contains(names, required_name),
            required_name,
            get(filter(names, name -> contains(name, required_name)), 0))""",
    )
    return matched_df.selectExpr(
        "* EXCEPT (names)",
        """CASE
            WHEN matched_name IS NULL THEN 'missing'
            WHEN matched_name = required_name THEN 'exact'
            ELSE 'substring'
        END AS match_kind""",
        "every(matched_name IS NOT NULL) OVER (PARTITION BY folder, file_name) AS file_ok",
    )


def diff_item_snapshots(landing: Landing) -> DataFrame:
    """Return items added, removed or changed between each company's two latest exports.

    The exports are compared only if both are in the same folder.
    """
    candidates = landing.choose([ITEMS.name], newest=2)
    comparable_keys = {
        (e.company, e.folder) for e in candidates if e.preference == 1
    } & {(e.company, e.folder) for e in candidates if e.preference == 2}
    exports = [e for e in candidates if (e.company, e.folder) in comparable_keys]
    is_latest = is_in("file_name", [e.file_name for e in exports if e.preference == 1])

    records_df = read_fields(
        landing, exports, [ITEMS["item_no"], *map(Field, AUDITED_ITEM_FIELDS)]
    )
    audited_struct = f"struct({', '.join(AUDITED_ITEM_FIELDS)})"
    items_df = aggregate_by(
        records_df.filter("item_no != ''"),
        ["company", "item_no"],
        old=f"max_by({audited_struct}, if({is_latest}, NULL, row_no))",
        new=f"max_by({audited_struct}, if({is_latest}, row_no, NULL))",
    )

    def field_change_expr(name: str) -> str:
        parser = parsing.number if name == "unitcost" else str
        is_changed = f"old.{name} != new.{name} AND {parser(f'old.{name}')} != {parser(f'new.{name}')}"
        return f"{is_changed}, '{name}', 'changed', old.{name}, new.{name}"

    change_exprs = [
        "old IS NULL, '', 'added', NULL, NULL",
        "new IS NULL, '', 'removed', NULL, NULL",
        *map(field_change_expr, AUDITED_ITEM_FIELDS),
    ]
    stack_expr = f"stack({len(change_exprs)}, {', '.join(change_exprs)})"
    changes_df = items_df.selectExpr(
        "company",
        "item_no",
        f"{stack_expr} AS (applies, field, change_kind, old_value, new_value)",
    )
    return changes_df.filter("applies").drop("applies")


def count_entry_type_spellings(
    landing: Landing, companies: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Rank the most frequent raw entry types in the value exports and flag the top purchase code."""
    raw_entry_type = Field("entry_type", headers=VALUE_ENTRIES["entry_type"].headers)
    records_df = read_fields(
        landing, landing.choose([VALUE_ENTRIES.name], companies), [raw_entry_type]
    )
    counts_df = aggregate_by(records_df, ["entry_type"], record_count="count(*)")
    rank_window = "OVER (ORDER BY record_count DESC, entry_type)"
    is_purchase = is_in("entry_type", PURCHASE_SPELLINGS)
    top_types_df = counts_df.orderBy(
        ["record_count", "entry_type"], ascending=[False, True]
    ).limit(top_n)
    return top_types_df.selectExpr(
        "entry_type",
        f"row_number() {rank_window} AS frequency_rank",
        "record_count",
        f"{is_purchase} AND count_if({is_purchase}) {rank_window} = 1 AS is_purchase_code",
    )
