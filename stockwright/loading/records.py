"""Parse and validate raw records into typed rows. Only a keyed feed's upsert needs a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from stockwright.functions.sql import choose, literal, is_in
from stockwright.loading.feeds import Feed, Field, names
from stockwright.operators.frames import with_columns_once, project
from stockwright.operators.upserts import deduplicate_keep_last, upsert_fields
from stockwright.sources.csv_records import Layouts
from stockwright.sources.landing import Export, Landing

# Codegen emits one method per step, and the JVM does not JIT-compile methods larger than 8 KB.
FIELDS_PER_STEP = 14

_PROVENANCE_COLUMNS = ("file_name", "company", "stamp", "row_no")


def _with_fields(df: DataFrame, layouts: Layouts, fields: Sequence[Field]) -> DataFrame:
    for start in range(0, len(fields), FIELDS_PER_STEP):
        batch = fields[start : start + FIELDS_PER_STEP]
        raw_exprs = (
            f"{layouts.field(f.spellings, f.absent)} AS raw_{f.name}" for f in batch
        )
        typed_exprs = {f.name: f.read(f"raw_{f.name}") for f in batch}
        df = with_columns_once(df.selectExpr("*", *raw_exprs), **typed_exprs)
    return df


def read_fields(
    landing: Landing, exports: Sequence[Export], fields: Sequence[Field]
) -> DataFrame:
    """Parse the given fields from every export record and return them with provenance columns."""
    layouts = Layouts(export.header for export in exports)
    parsed_df = _with_fields(layouts.attach(landing.records(exports)), layouts, fields)
    return parsed_df.selectExpr(*_PROVENANCE_COLUMNS, *(field.name for field in fields))


def _rejection_reason_expr(feed: Feed, field_expr: Callable[[Field], str]) -> str:
    """Build the SQL expression for a record's rejection reason, which is null for valid records.

    ``field_expr`` maps a field to the expression for its typed value.
    """
    is_missing_key = " OR ".join(
        f"{field_expr(feed[name])} = ''" for name in feed.required
    )
    check_clauses = (
        f"WHEN {field_expr(feed[name])} {condition} THEN {literal(reason)}"
        for reason, (name, condition) in feed.checks.items()
    )
    return (
        f"CASE WHEN {is_missing_key} THEN 'missing_key' {' '.join(check_clauses)} END"
    )


def validate_records(
    df: DataFrame, layouts: Layouts, feeds: Sequence[Feed]
) -> DataFrame:
    """Validate the given feeds' records in one pass, adding a ``reason`` that is null if valid."""
    header_aliases = dict.fromkeys(
        field.spellings for feed in feeds for field in feed.screened
    )
    raw_cols = {
        aliases: f"text_{index}" for index, aliases in enumerate(header_aliases)
    }
    feed_records_df = df.filter(is_in("feed", names(feeds)))
    extracted_df = layouts.pick(
        feed_records_df, {name: aliases for aliases, name in raw_cols.items()}
    )
    when_clauses = " ".join(
        f"WHEN {literal(feed.name)} THEN {_rejection_reason_expr(feed, lambda f: f.read(raw_cols[f.spellings]))}"
        for feed in feeds
    )
    return with_columns_once(extracted_df, reason=f"CASE feed {when_clauses} END")


def read_valid_records(
    landing: Landing, exports: Sequence[Export], feed: Feed
) -> DataFrame:
    """Read the feed's records that pass validation. Only valid records are fully parsed."""
    feed_exports = [export for export in exports if export.feed == feed.name]
    layouts = Layouts(export.header for export in feed_exports)
    records_df = _with_fields(
        layouts.attach(landing.records(feed_exports)), layouts, feed.screened
    )
    valid_df = records_df.filter(
        f"{_rejection_reason_expr(feed, lambda field: field.name)} IS NULL"
    )
    return _with_fields(
        valid_df, layouts, [f for f in feed.fields if f not in feed.screened]
    )


def load_feed(landing: Landing, exports: Sequence[Export], feed: Feed) -> DataFrame:
    """Build the feed's table from its exports. For duplicate keys, later ``exports`` take precedence."""
    valid_df = read_valid_records(landing, exports, feed)
    select_list = ", ".join([*feed.provenance, *(field.name for field in feed.fields)])
    if not feed.key:
        return project(valid_df, select_list)
    file_order = {
        e.file_name: index for index, e in enumerate(exports) if e.feed == feed.name
    }
    versions_df = project(
        valid_df, f"{select_list}, {choose('file_name', file_order, '0')} AS turn"
    )
    if feed.updated:
        return project(
            upsert_fields(versions_df, feed.key, ["turn", "row_no"], feed.updated),
            select_list,
        )
    return project(
        deduplicate_keep_last(versions_df, feed.key, ["turn", "row_no"]), select_list
    )
