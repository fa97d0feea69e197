"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.sinks.store import Store

PURCHASE_DOCUMENTS = ("purchase_headers", "purchase_lines")

_DOCUMENT_SCHEMA = """document_no STRING, company STRING, stage STRING, document_type INT,
        occurrence INT, version_no INT"""

SCHEMAS = {
    "item_ledger": """
        entry_no BIGINT, company STRING, posting_date DATE, created_at TIMESTAMP_NTZ,
        entry_type INT, item_no STRING, location_code STRING, quantity DECIMAL(15, 2),
        invoiced_quantity DECIMAL(15, 2), remaining_quantity DECIMAL(15, 2), document_type INT,
        document_no STRING, document_line_no INT, source_type INT, source_no STRING,
        order_type INT, order_no STRING, drop_shipment BOOLEAN, variant_code STRING,
        branch_code STRING, description STRING""",
    "value_entries": """
        entry_no BIGINT, company STRING, posting_date DATE, created_at TIMESTAMP_NTZ,
        item_ledger_entry_no BIGINT, entry_type INT, item_no STRING, location_code STRING,
        document_no STRING, source_type INT, source_no STRING, invoiced_quantity DECIMAL(15, 2),
        valued_quantity DECIMAL(15, 2), cost_amount_actual DECIMAL(15, 2),
        cost_amount_expected DECIMAL(15, 2), sales_amount_actual DECIMAL(15, 2),
        sales_amount_expected DECIMAL(15, 2), cost_per_unit DECIMAL(15, 4), branch_code STRING,
        description STRING""",
    "item_master": """
        item_no STRING, company STRING, description STRING, description_2 STRING, base_uom STRING,
        unit_cost DECIMAL(15, 4), standard_cost DECIMAL(15, 4), unit_price DECIMAL(15, 4),
        vendor_no STRING, blocked BOOLEAN, lead_time_calc STRING, item_category_code STRING,
        last_date_modified DATE, inventory_posting_group STRING, reordering_policy INT,
        reorder_point DECIMAL(15, 2), safety_stock_qty DECIMAL(15, 2),
        minimum_order_qty DECIMAL(15, 2), maximum_order_qty DECIMAL(15, 2),
        reorder_quantity DECIMAL(15, 2), maximum_inventory DECIMAL(15, 2),
        order_multiple DECIMAL(15, 2), costing_method INT, purchasing_code STRING,
        sales_blocked BOOLEAN, purchasing_blocked BOOLEAN,
        vendor_catalog ARRAY<STRUCT<
            vendor_no STRING, vendor_item_no STRING, lead_time_calc STRING,
            last_direct_cost DECIMAL(15, 4), minimum_order_qty DECIMAL(15, 2)>>""",
    "address_cards": """
        code STRING, company STRING, kind STRING, name STRING, name_2 STRING, address STRING,
        city STRING, state STRING, post_code STRING, country STRING, phone STRING, email STRING,
        posting_group STRING, payment_terms STRING, blocked INT, currency_code STRING,
        lead_time_calc STRING, price_group STRING, salesperson_code STRING,
        credit_limit DECIMAL(15, 2)""",
    "purchase_headers": f"""
        {_DOCUMENT_SCHEMA}, vendor_no STRING, vendor_name STRING, order_date DATE,
        expected_receipt_date DATE, requested_receipt_date DATE, status INT, location_code STRING,
        purchaser_code STRING, vendor_order_no STRING, order_no STRING, posting_date DATE""",
    "purchase_lines": f"""
        {_DOCUMENT_SCHEMA}, line_no INT, line_type INT, item_no STRING, description STRING,
        quantity DECIMAL(15, 2), direct_unit_cost DECIMAL(15, 4), drop_shipment BOOLEAN,
        location_code STRING, expected_receipt_date DATE, quantity_received DECIMAL(15, 2),
        quantity_invoiced DECIMAL(15, 2), outstanding_quantity DECIMAL(15, 2),
        unit_cost_lcy DECIMAL(15, 4), completely_received BOOLEAN, return_reason STRING""",
    "vendor_ledger": """
        entry_no BIGINT, company STRING, vendor_no STRING, posting_date DATE, due_date DATE,
        document_type INT, document_no STRING, description STRING, amount DECIMAL(15, 2),
        remaining_amount DECIMAL(15, 2), is_open BOOLEAN""",
    "shipment_lines": """
        shipment_no STRING, company STRING, line_no INT, posting_date DATE, line_type INT,
        order_no STRING, customer_no STRING, item_no STRING, description STRING,
        location_code STRING, quantity DECIMAL(15, 2), unit_price DECIMAL(15, 4),
        line_discount_pct DECIMAL(15, 2), item_category_code STRING, drop_shipment BOOLEAN""",
    "export_rows": "file_name STRING, folder STRING, row_no BIGINT, header STRING, record STRING",
    "api_pages": """
        page_id BIGINT, source_system STRING, pull_date DATE, endpoint STRING,
        fetched_at TIMESTAMP_NTZ, http_status INT, body STRING""",
    "planner_edits": """
        edit_id BIGINT, kind STRING, ref_no STRING, updated_at TIMESTAMP_NTZ, updated_by STRING,
        ship_this_month STRING, material_ordered STRING, reviewed_ship_date DATE, notes STRING,
        location_code STRING, excluded BOOLEAN, box_qty DECIMAL(15, 2),
        supplement STRUCT<
            returnable BOOLEAN, nncr_flag BOOLEAN, customer_contract_flag BOOLEAN,
            drop_ship_only BOOLEAN, physical_space_available BOOLEAN, stocking_override STRING>""",
    "app_settings": """
        kind STRING, code STRING, budget_group STRING, on_date DATE, amount DECIMAL(15, 2),
        forecast DECIMAL(15, 2), shipped_not_invoiced DECIMAL(15, 2), label STRING,
        rule STRUCT<field_name STRING, operator STRING, field_value STRING, is_active BOOLEAN>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return Store(spark, data_dir).read(name, SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, picking up Parquet files as they arrive."""
    path = Store(spark, data_dir).path(name)
    if not path.exists():
        raise FileNotFoundError(f"No table to watch at {path}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so use a glob for single-file tables.
    return reader.parquet(
        str(path) if path.is_folder() else f"{data_dir}/{{{name}}}.parquet"
    )
