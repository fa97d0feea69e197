"""Convert landed API pages into the CSV feeds that the loaders read."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from stockwright.config import LEDGER_YEARS
from stockwright.extracts.csv_layouts import layout
from stockwright.functions import json_values as js
from stockwright.functions.sql import choose, literal, is_in
from stockwright.operators.frames import (
    with_columns,
    iter_batches,
    create_local_df,
    project,
    aggregate_by,
)
from stockwright.operators.joins import semi_join
from stockwright.operators.upserts import deduplicate_keep_last
from stockwright.session import run_concurrently
from stockwright.sinks.csv_exports import (
    build_csv_projection,
    count_records,
    is_path_safe_name,
    withdraw_export,
    write_exports,
)
from stockwright.sinks.files import SharedPath
from stockwright.sinks.scratch import materialize
from stockwright.sinks.store import Store
from stockwright.sources.api_pages import (
    PULL_KEY,
    PULL_SCHEMA,
    RECORD_ORDER,
    explode_records,
    parse_pages,
    get_record_type,
)

_EXPORTED_PULL_KEY = [*PULL_KEY, "endpoint"]
_JOURNAL_SCHEMA = f"""{PULL_SCHEMA}, endpoint STRING, fingerprint BIGINT, feed STRING, file_name STRING,
    complete BOOLEAN"""
_PARTIAL_SUFFIX = ".partial"
# Marker file for exports written by this module. Completed files from other sources are never withdrawn.
_PULLED = "_PULLED"


@dataclass(frozen=True)
class ApiFeed:
    """An endpoint's target feed, header-to-field name overrides and row filter."""

    feed: str
    renamed: Mapping[str, str]
    keep: str = "true"


API_FEEDS = {
    "locations": ApiFeed("Locations", {"Name 2": "Address_2"}),
    "customers": ApiFeed(
        "Customers",
        {
            "Customer No.": "No",
            "State": "County",
            "Country": "Country_Region_Code",
            "Credit Limit": "Credit_Limit_LCY",
        },
    ),
    "item_list": ApiFeed(
        "Items",
        {"Item No.": "No"},
        f"{js.is_json_boolean('Blocked', False)} AND Type = 'Inventory'",
    ),
    "sku": ApiFeed(
        "QoH", {"Qty on Hand": "Inventory"}, f"{js.code('Variant_Code')} = ''"
    ),
    "item_ledger": ApiFeed(
        "ILE",
        {"Branch Code": "Global_Dimension_1_Code", "Company Source": "source_system"},
        f"{js.day('Posting_Date')} >= date_sub(pull_date, {365 * LEDGER_YEARS})",
    ),
}


def _fingerprint_pulls(pages: DataFrame) -> DataFrame:
    """Compute a fingerprint of each pull's page IDs without reading the page bodies."""
    page_ids = pages.select(*_EXPORTED_PULL_KEY, "page_id").distinct()
    return aggregate_by(
        page_ids, _EXPORTED_PULL_KEY, fingerprint="bit_xor(xxhash64(page_id))"
    )


def _validate_pulls(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Add each pull's first invalid page ID, if any, and its feed and export file name."""
    first_invalid_pages = aggregate_by(
        parse_pages(semi_join(pages, pulls.select(*_EXPORTED_PULL_KEY))),
        _EXPORTED_PULL_KEY,
        broke_at="min(if(records IS NULL, page_id, NULL))",
    )
    return project(
        pulls.join(first_invalid_pages, _EXPORTED_PULL_KEY),
        f"""*, {choose("endpoint", {name: config.feed for name, config in API_FEEDS.items()})} AS feed,
        concat_ws('_', feed, source_system, date_format(pull_date, 'yyyy_MM_dd'))
            || if(broke_at IS NULL, '.csv', '.csv{_PARTIAL_SUFFIX}') AS file_name""",
    )


def _build_export_rows(
    pages: DataFrame, endpoint: str, pulls: Sequence[Row]
) -> DataFrame:
    """Build the pulls' CSV rows, range-partitioned by page ID to preserve order across part files."""
    config = API_FEEDS[endpoint]
    pulls_df = create_local_df(
        pages.sparkSession,
        [
            (pull.source_system, pull.pull_date, pull.broke_at, pull.file_name)
            for pull in pulls
        ],
        f"{PULL_SCHEMA}, broke_at BIGINT, file_name STRING",
    )
    date_filter = is_in("pull_date", sorted({pull.pull_date for pull in pulls}))
    valid_pages = (
        pages.filter(f"endpoint = {literal(endpoint)} AND {date_filter}")
        .join(pulls_df.hint("broadcast"), list(PULL_KEY))
        .filter("broke_at IS NULL OR page_id < broke_at")
        .repartitionByRange("page_id")
        .dropDuplicates(["page_id"])
    )
    parsed = parse_pages(valid_pages, get_record_type(endpoint))
    records = explode_records(parsed, "file_name").filter(config.keep)
    fields = {
        h: js.code(f)
        for h, f in layout(config.feed, records.columns, config.renamed).items()
    }
    return records.selectExpr(*build_csv_projection(fields), "file_name", *RECORD_ORDER)


def _export_batch(
    pages: DataFrame, target: SharedPath, batch: Sequence[Row]
) -> DataFrame:
    """Export a batch of pulls in one pass per endpoint and return their journal entries."""
    spark = pages.sparkSession
    pulls = {pull.file_name: pull for pull in batch}

    def export_endpoint(endpoint: str) -> dict[str, str]:
        def build_rows(file_names: Sequence[str]) -> DataFrame:
            return _build_export_rows(
                pages, endpoint, [pulls[name] for name in file_names]
            )

        files = [name for name, pull in pulls.items() if pull.endpoint == endpoint]
        for final_name in (
            name.removesuffix(_PARTIAL_SUFFIX)
            for name in files
            if name.endswith(_PARTIAL_SUFFIX)
        ):
            if (
                is_path_safe_name(final_name)
                and (target / final_name / _PULLED).exists()
            ):
                withdraw_export(target, final_name)
        return write_exports(target, files, build_rows, RECORD_ORDER, _PULLED)

    errors = run_concurrently(
        spark,
        [partial(export_endpoint, name) for name in {pull.endpoint for pull in batch}],
    )
    failed_files = set().union(*errors)
    outcomes = create_local_df(
        spark,
        [
            (*pull[:4], pull.feed, name, pull.broke_at is None, name in failed_files)
            for name, pull in pulls.items()
        ],
        f"{_JOURNAL_SCHEMA}, failed BOOLEAN",
    )
    counts = count_records(target, [name for name in pulls if name not in failed_files])
    return with_columns(
        outcomes.join(counts, "file_name", "left"),
        row_count="if(failed, NULL, coalesce(row_count, 0))",
        written_at="current_timestamp()",
    ).drop("failed")


def export_pages(
    pages: DataFrame, folder: str, endpoints: Sequence[str] = tuple(API_FEEDS)
) -> DataFrame:
    """Export the pulls for the given endpoints and report the row count read back from each export.

    A journal in the folder tracks exported pulls. Only pending pulls are written, in batches:
    new pulls, pulls with new pages, and pulls whose export failed or is missing.

    An incomplete pull is written up to its first invalid page with a ``.partial`` suffix, which loaders
    ignore. If it was previously published as complete, that export is withdrawn. A failed export is
    logged and has a null ``row_count``; all others are still written.
    """
    if unknown := [endpoint for endpoint in endpoints if endpoint not in API_FEEDS]:
        raise ValueError(f"Unknown endpoints {unknown}; known: {', '.join(API_FEEDS)}")
    spark = pages.sparkSession
    target = SharedPath(spark, str(folder))
    journal = Store(spark, str(target / "_journal"))
    pages = pages.filter(is_in("endpoint", endpoints))
    pending = landed = materialize(_fingerprint_pulls(pages))

    def read_latest_outcomes() -> DataFrame:
        entries = journal.read(
            "exports", f"{_JOURNAL_SCHEMA}, row_count BIGINT, written_at TIMESTAMP"
        )
        return deduplicate_keep_last(entries, _EXPORTED_PULL_KEY, ["written_at"])

    if journal.has("exports"):
        existing_files = create_local_df(spark, zip(target.names()), "file_name STRING")
        exported = (
            read_latest_outcomes()
            .filter("row_count IS NOT NULL")
            .join(existing_files, "file_name")
        )
        pending = materialize(landed.join(exported, landed.columns, "left_anti"))
    for batch in iter_batches(_validate_pulls(pages, pending)):
        journal.append("exports", _export_batch(pages, target, batch).repartition(1))
    return project(
        read_latest_outcomes().join(landed, landed.columns),
        "source_system, pull_date, feed, file_name, complete, row_count",
    )
