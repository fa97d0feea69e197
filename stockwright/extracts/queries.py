"""Job entry points that run the extracts on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.config import DEFAULT_AS_OF
from stockwright.extracts import api_feeds, masters, profiles, purchase_documents
from stockwright.operators.frames import with_columns, project
from stockwright.sinks.scratch import checkpoint, resolve_output_store
from stockwright.sinks.store import Store
from stockwright.sources.tables import (
    PURCHASE_DOCUMENTS,
    SCHEMAS,
    read_table,
    read_tables,
)


def extract_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unblocked item cards for all companies, with cost and planning fields."""
    return project(
        masters.get_active_items(read_table(spark, data_dir, "item_master")),
        """company, item_no, description, description_2, base_uom, unit_cost, standard_cost,
        unit_price, vendor_no, blocked, lead_time_calc, item_category_code, last_date_modified,
        inventory_posting_group, reordering_policy, reorder_point, safety_stock_qty,
        minimum_order_qty, maximum_order_qty, reorder_quantity, maximum_inventory, order_multiple,
        costing_method, purchasing_code, sales_blocked, purchasing_blocked""",
    )


def purchase_order_lines(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Extract open PO lines with promised date, days late, confirmation status and uninvoiced receipts."""
    headers, lines = read_tables(spark, data_dir, *PURCHASE_DOCUMENTS)
    order_lines = purchase_documents.open_order_lines(headers, lines, as_of)
    return with_columns(order_lines, rni_value="double(rni_value)")


def extract_address_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unblocked customers and vendors, and all locations."""
    return project(
        masters.get_active_address_cards(read_table(spark, data_dir, "address_cards")),
        """company, kind, code, name, name_2, address, city, state, post_code, country, phone, email,
        posting_group, payment_terms, currency_code, lead_time_calc, price_group, salesperson_code,
        credit_limit""",
    )


def item_vendor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's vendors with their cost, lead time and terms."""
    return masters.vendor_catalog(
        *read_tables(spark, data_dir, "item_master", "address_cards")
    )


def vendor_returns(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Extract the last two years of vendor returns, with cost and return reason."""
    headers, lines = read_tables(spark, data_dir, *PURCHASE_DOCUMENTS)
    return purchase_documents.returned_lines(headers, lines, as_of)


def observed_lead_times(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each receipt line's actual and promised lead time from its archived order."""
    headers, lines = read_tables(spark, data_dir, *PURCHASE_DOCUMENTS)
    return purchase_documents.observed_lead_times(headers, lines, as_of)


def api_pull_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each API pull's status, flag the current pull and quarantine unreadable pages."""
    validated_pages = checkpoint(
        api_feeds.validate_pages(read_table(spark, data_dir, "api_pages"))
    )
    resolve_output_store(spark, output).write(
        "page_quarantine", api_feeds.unreadable_pages(validated_pages)
    )
    return api_feeds.compute_pull_status(validated_pages)


def api_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each API endpoint's fields with counts of present, empty, numeric and date values."""
    return api_feeds.profile_fields(read_table(spark, data_dir, "api_pages"))


def stock_from_sku_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract API-reported stock per item and location, without aggregating a ledger."""
    return api_feeds.get_reported_stock_balances(
        read_table(spark, data_dir, "api_pages")
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, columns and a sample value for each input table."""
    return profiles.profile_tables(Store(spark, data_dir), list(SCHEMAS))


def company_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entry count and posting date range per ledger and company."""
    ledger_names = ("item_ledger", "value_entries", "vendor_ledger")
    return profiles.profile_companies(
        {name: read_table(spark, data_dir, name) for name in ledger_names}
    )
