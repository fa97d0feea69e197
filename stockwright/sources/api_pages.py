"""Validate landed response pages from the ERP's web API and extract their records."""

from pyspark.sql import DataFrame

from stockwright.functions.sql import literal
from stockwright.operators.frames import with_columns_once, aggregate_by
from stockwright.operators.joins import semi_join
from stockwright.sinks.scratch import materialize

PULL_KEY = ("source_system", "pull_date")
PULL_SCHEMA = "source_system STRING, pull_date DATE"
RECORD_ORDER = ("page_id", "position")


def _build_field_types(string_fields: str, typed: str = "") -> dict[str, str]:
    """Map field names to types. Most are strings, since numbers may arrive quoted or malformed.

    The ``typed`` fields are variants, which distinguish true from "true" and null from missing.
    """
    return dict.fromkeys(string_fields.split(), "STRING") | dict.fromkeys(
        typed.split(), "VARIANT"
    )


_OPEN_QUANTITY_FIELDS = "Remaining_Quantity Remaining_Qty Quantity"

ENDPOINT_FIELDS = {
    "sales_lines": _build_field_types(
        """Document_Type Document_No Line_No Sell_to_Customer_No Sell_to_Customer_Name
        Location_Code No Description Quantity Outstanding_Quantity Unit_of_Measure_Code
        Line_Amount Shipment_Date Inventory""",
        typed="Drop_Shipment",
    ),
    "sales_orders": _build_field_types(
        "No Created_By Order_Date Sell_to_Customer_Name"
    ),
    "purchase_lines": _build_field_types(
        "Document_Type Document_No No Location_Code Outstanding_Quantity Expected_Receipt_Date"
    ),
    "assembly_orders": _build_field_types(
        "Item_No Assembly_Item_No Location_Code", typed=_OPEN_QUANTITY_FIELDS
    ),
    "production_orders": _build_field_types(
        "Source_No Item_No Location_Code", typed=_OPEN_QUANTITY_FIELDS
    ),
    "item_ledger": _build_field_types(
        """Posting_Date Entry_Type Document_Type Document_No Item_No Description Location_Code
        Quantity Invoiced_Quantity Remaining_Quantity Source_No Source_Type Drop_Shipment
        Document_Line_No Order_Type Order_No Variant_Code Global_Dimension_1_Code
        Global_Dimension_2_Code""",
        typed="Entry_No",
    ),
    "sku": _build_field_types("Item_No Location_Code Variant_Code Inventory"),
    "item_list": _build_field_types(
        """No Description Description_2 Type Base_Unit_of_Measure Unit_Cost Standard_Cost
        Unit_Price Vendor_No Lead_Time_Calculation Item_Category_Code Last_Date_Modified
        Inventory_Posting_Group Costing_Method""",
        typed="Blocked",
    ),
    "customers": _build_field_types(
        "No Name City County Country_Region_Code Payment_Terms_Code Credit_Limit_LCY Blocked"
    ),
    "locations": _build_field_types("Code Name Address_2 City County"),
}

# Validates the JSON syntax of every record without retaining any fields.
EMPTY_STRUCT_TYPE = "STRUCT<>"


def get_record_type(endpoint: str) -> str:
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in ENDPOINT_FIELDS[endpoint].items()
    )
    return f"STRUCT<{fields}>"


def parse_pages(pages: DataFrame, record_type: str = EMPTY_STRUCT_TYPE) -> DataFrame:
    """Add ``records``, an array of ``record_type`` that is null for unreadable pages.

    A page is readable if it has HTTP status 200 and its body is a single complete JSON object whose
    ``value`` is an array of objects. No records are recovered from truncated pages.
    """
    # The JSON parser stops after the first value and ignores trailing content. To detect that, wrap
    # the body and append a sentinel, which is reached only if the body is exactly one value.
    wrapped_body = """'{"framed":[' || body || ',{"end_mark":true}]}'"""
    schema = f"framed ARRAY<STRUCT<value: ARRAY<{record_type}>, end_mark: BOOLEAN>>, malformed STRING"
    parse_expr = f"""from_json(if(http_status = 200, {wrapped_body}, NULL), {literal(schema)}, map(
        'allowSingleQuotes', 'false',
        'allowNonNumericNumbers', 'false',
        'columnNameOfCorruptRecord', 'malformed'
    ))"""
    records_expr = "get(_page.framed, 0).value"
    return with_columns_once(pages, _page=parse_expr).selectExpr(
        "* EXCEPT (_page)",
        f"""CASE
            WHEN _page.malformed IS NULL AND size(_page.framed) = 2
                AND get(_page.framed, 1).end_mark AND forall({records_expr}, item -> item IS NOT NULL)
            THEN {records_expr}
        END AS records""",
    )


def explode_records(parsed_pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode parsed pages into one row per record, with its pull key, page ID, position and fields."""
    page_cols = [*PULL_KEY, "page_id", *extra_cols]
    exploded = parsed_pages.selectExpr(
        *page_cols, "posexplode_outer(records) AS (position, record)"
    )
    return exploded.filter("position IS NOT NULL").selectExpr(
        *page_cols, "position", "record.*"
    )


def extract_endpoint_records(pages: DataFrame, endpoint: str) -> DataFrame:
    """Extract records from an endpoint's readable pages. Duplicate pages yield duplicate records."""
    endpoint_pages = pages.filter(f"endpoint = {literal(endpoint)}")
    return explode_records(parse_pages(endpoint_pages, get_record_type(endpoint)))


def _valid_pull_dates_expr(condition: str) -> str:
    """Build an aggregate expression for the pull dates on which every page satisfies ``condition``."""
    return f"array_except(collect_set(pull_date), collect_set(if({condition}, NULL, pull_date)))"


def get_latest_readable_pulls(checked_pages: DataFrame) -> DataFrame:
    """Return each source's latest pull in which all of the given pages are ``readable``."""
    readable_dates = _valid_pull_dates_expr("readable")
    return aggregate_by(
        checked_pages, ["source_system"], pull_date=f"array_max({readable_dates})"
    ).dropna()


def get_current_pulls(pages: DataFrame, endpoint: str) -> DataFrame:
    """Return each source's latest pull that has pages for the endpoint, all of them readable.

    Pulls are listed without reading response bodies, and only each source's latest is parsed at
    first. If it is unreadable, older pulls are checked in batches that double in size each time.
    """
    endpoint_pages = pages.filter(f"endpoint = {literal(endpoint)}")
    http_ok_dates = _valid_pull_dates_expr("http_status = 200")
    search_state = aggregate_by(
        endpoint_pages,
        ["source_system"],
        untried=f"sort_array({http_ok_dates}, false)",
        found="date(NULL)",
    )
    search_state = materialize(search_state)
    batch_size = 1
    while not (
        pending := search_state.filter("found IS NULL AND size(untried) > 0")
    ).isEmpty():
        candidates = pending.selectExpr(
            "source_system", f"explode(slice(untried, 1, {batch_size})) AS pull_date"
        )
        parsed = parse_pages(semi_join(endpoint_pages, candidates))
        readable_pulls = get_latest_readable_pulls(
            parsed.selectExpr(*PULL_KEY, "records IS NOT NULL AS readable")
        )
        search_state = search_state.join(
            readable_pulls, "source_system", "left"
        ).selectExpr(
            "source_system",
            f"slice(untried, {batch_size + 1}, size(untried)) AS untried",
            "coalesce(found, pull_date) AS found",
        )
        search_state = materialize(search_state)
        batch_size = 2 * batch_size
    return search_state.filter("found IS NOT NULL").selectExpr(
        "source_system", "found AS pull_date"
    )


def get_current_pages(pages: DataFrame, endpoint: str = "sales_lines") -> DataFrame:
    """Return the pages of all endpoints for the pulls selected by :func:`get_current_pulls`."""
    return semi_join(pages, get_current_pulls(pages, endpoint))
