"""Extracts from landed API pages: pull status, field profiles, stock balances and ledger entries."""

from pyspark.sql import DataFrame

from stockwright.functions import json_values as js
from stockwright.functions.parsing import parse_plain_number
from stockwright.operators.frames import (
    with_columns,
    with_columns_once,
    project,
    aggregate_by,
)
from stockwright.operators.upserts import deduplicate_keep_last
from stockwright.sources.api_pages import (
    PULL_KEY,
    RECORD_ORDER,
    get_current_pages,
    extract_endpoint_records,
    explode_records,
    parse_pages,
)


def unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return distinct pages with an HTTP error or malformed body, labeled with a ``reason``."""
    return project(
        parsed_pages.filter("records IS NULL"),
        """page_id, source_system, pull_date, endpoint, fetched_at, http_status, body,
        if(http_status = 200, 'malformed_body', 'http_error') AS reason""",
    ).distinct()


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return distinct pages with a ``records`` count, or the raw body if the page is unreadable."""
    return project(
        parse_pages(pages),
        """* EXCEPT (body, records), array_size(records) AS records,
        if(records IS NULL, body, NULL) AS body""",
    ).distinct()


def compute_pull_status(validated_pages: DataFrame) -> DataFrame:
    """Count pages and records per pull and endpoint from the output of :func:`validate_pages`.

    ``is_current`` flags the pull used for the backlog: each source's latest pull whose sales line
    pages are all readable.
    """
    status = aggregate_by(
        validated_pages,
        [*PULL_KEY, "endpoint"],
        page_count="count(*)",
        unreadable_pages="count_if(records IS NULL)",
        record_count="coalesce(sum(records), 0)",
        first_unreadable_page="min(if(records IS NULL, page_id, NULL))",
    )
    complete_pull_date = (
        "if(endpoint = 'sales_lines' AND unreadable_pages = 0, pull_date, NULL)"
    )
    return status.selectExpr(
        "*",
        f"pull_date <=> max({complete_pull_date}) OVER (PARTITION BY source_system) AS is_current",
    )


def profile_fields(pages: DataFrame) -> DataFrame:
    """Profile each endpoint's fields with present, empty, numeric and date counts and a sample."""
    distinct_pages = project(pages, "page_id, endpoint, http_status, body").distinct()
    records = parse_pages(distinct_pages, "MAP<STRING, STRING>").selectExpr(
        "endpoint", "explode_outer(records) AS record"
    )
    # JSON allows duplicate keys in a record; keep the last one, consistent with the other readers.
    flagged_records = with_columns_once(
        records, is_plain="size(array_distinct(map_keys(record))) = size(record)"
    )
    fields = flagged_records.selectExpr(
        "*", "posexplode_outer(record) AS (i, field_name, value)"
    ).filter(
        """i IS NOT NULL
        AND (is_plain OR i = size(record) - array_position(reverse(map_keys(record)), field_name))"""
    )
    # Values repeat heavily, so pre-aggregate to parse each distinct value only once.
    value_counts = aggregate_by(
        fields, ["endpoint", "field_name", "value"], times="count(*)"
    )
    return aggregate_by(
        with_columns(value_counts, code=js.code("value")),
        ["endpoint", "field_name"],
        present_count="sum(times)",
        empty_count="sum(if(code = '', times, 0))",
        number_count=f"sum(if({parse_plain_number('code')} IS NULL, 0, times))",
        date_count=f"sum(if({js.day('value')} IS NULL, 0, times))",
        sample_value="min(nullif(code, ''))",
    )


def get_reported_stock_balances(pages: DataFrame) -> DataFrame:
    """Return the last stock balance per item and location in each source's latest complete pull."""
    records = extract_endpoint_records(get_current_pages(pages, "sku"), "sku")
    balances = project(
        records.filter(
            f"{js.code('Variant_Code')} = '' AND {js.code('Item_No')} != ''"
        ),
        f"""source_system, {js.code("Item_No")} AS item_no,
        {js.code("Location_Code")} AS location_code, pull_date,
        {js.number("Inventory")} AS qty_on_hand, page_id, position""",
    )
    keys = ["source_system", "item_no", "location_code"]
    return deduplicate_keep_last(balances, keys, RECORD_ORDER).drop(*RECORD_ORDER)


def parse_ledger_records(parsed_pages: DataFrame) -> DataFrame:
    """Extract typed records from parsed ledger pages. ``reason`` is null for valid records."""
    code_fields = ("entry_type", "document_no", "item_no", "location_code", "source_no")
    typed_records = project(
        explode_records(parsed_pages),
        f"""source_system, {js.as_integer("Entry_No")} AS entry_no,
        {js.day("Posting_Date")} AS posting_date,
        {", ".join(f"{js.code(name)} AS {name}" for name in code_fields)},
        {js.number("Quantity")} AS quantity,
        {js.number("Remaining_Quantity")} AS remaining_quantity, page_id, position""",
    )
    return typed_records.selectExpr(
        "*",
        """CASE
            WHEN entry_no IS NULL THEN 'bad_entry_no'
            WHEN item_no = '' THEN 'missing_item'
            WHEN posting_date IS NULL THEN 'bad_date'
        END AS reason""",
    )
