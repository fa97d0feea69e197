"""Entry points that run the loaders and export checks on a directory of input tables.

Each loader overwrites its table in the ``output`` store (a new store by default) and returns the
written data.
"""

from pyspark.sql import DataFrame, SparkSession

from stockwright.config import COMPANIES
from stockwright.loading import enrichment, feeds, inspection
from stockwright.loading.audit import (
    QUARANTINE_SCHEMA,
    QUARANTINE_TABLE,
    quarantine_rejects,
)
from stockwright.loading.feeds import Feed
from stockwright.loading.records import load_feed
from stockwright.operators.frames import with_columns, project, union_by_name
from stockwright.operators.upserts import insert_missing
from stockwright.session import run_concurrently
from stockwright.sinks.scratch import resolve_output_store
from stockwright.sources.landing import LandedTable, filter_by_companies
from stockwright.sources.tables import read_table


def _read_landing(spark: SparkSession, data_dir: str) -> LandedTable:
    return LandedTable(read_table(spark, data_dir, "export_rows"))


def _load_live(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed
) -> DataFrame:
    landing = _read_landing(spark, data_dir)
    df = load_feed(landing, landing.choose([feed.name], [COMPANIES.live]), feed)
    return resolve_output_store(spark, output).write(feed.table, df)


def _load_ledger(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed
) -> DataFrame:
    landing = _read_landing(spark, data_dir)
    store = resolve_output_store(spark, output)
    exports = landing.choose([feed.name], COMPANIES.all)
    ledger_df, _ = run_concurrently(
        spark,
        [
            lambda: store.write(feed.table, load_feed(landing, exports, feed)),
            lambda: quarantine_rejects(landing, exports, store),
        ],
    )
    return ledger_df


def snapshot_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landed files, flagging the latest complete export per feed and company."""
    return inspection.summarize_files(read_table(spark, data_dir, "export_rows"))


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that parse as a number, flag or date, per landed file and column."""
    return inspection.profile_columns(read_table(spark, data_dir, "export_rows"))


def export_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ledger and value export has the columns required by the rollups."""
    return inspection.check_required_columns(read_table(spark, data_dir, "export_rows"))


def item_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes between the two latest item master exports."""
    return inspection.diff_item_snapshots(_read_landing(spark, data_dir))


def entry_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent raw entry types in the value exports."""
    return inspection.count_entry_type_spellings(
        _read_landing(spark, data_dir), COMPANIES.all
    )


def load_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all records rejected by the live and history builds, with their file, row and reason."""
    landing = _read_landing(spark, data_dir)
    store = resolve_output_store(spark, output)
    exports = [
        export
        for export in landing.choose(feeds.names(feeds.LIVE_FEEDS), COMPANIES.all)
        if export.company == COMPANIES.live
        or export.feed in feeds.names(feeds.HISTORY_FEEDS)
    ]
    quarantine_rejects(landing, exports, store, keep_non_purchases=True)
    return store.read(QUARANTINE_TABLE, QUARANTINE_SCHEMA)


def load_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one record per item from the live company, falling back to upserted legacy records."""
    landing = _read_landing(spark, data_dir)
    exports = landing.choose([feeds.ITEMS.name], COMPANIES.all)
    live_df, history_df = (
        with_columns(
            load_feed(landing, filter_by_companies(exports, companies), feeds.ITEMS),
            store=f"'{name}'",
        )
        for name, companies in (
            ("live", [COMPANIES.live]),
            ("history", COMPANIES.legacy),
        )
    )
    merged_df = insert_missing(live_df, history_df, feeds.ITEMS.key)
    return project(
        resolve_output_store(spark, output).write(feeds.ITEMS.table, merged_df),
        """item_no, store, description, description_2, base_uom, unit_cost, standard_cost,
        unit_price, vendor_no, blocked, lead_time_calc, item_category_code, last_date_modified,
        inventory_posting_group, reordering_policy, reorder_point, safety_stock_qty,
        minimum_order_qty, maximum_order_qty, reorder_quantity, maximum_inventory, order_multiple,
        costing_method, purchasing_code, sales_blocked, purchasing_blocked""",
    )


def load_item_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load cleaned, typed stock movements from all companies' ledger exports."""
    return project(
        _load_ledger(spark, data_dir, output, feeds.ITEM_LEDGER),
        """file_name, row_no, company_source, batch_date, entry_no, posting_date, entry_type,
        document_no, item_no, description, location_code, quantity, invoiced_quantity,
        remaining_quantity, source_no, source_type, drop_shipment, order_type, order_no,
        branch_code""",
    )


def load_value_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load purchase entries from all companies' value exports, used to compute ledger spend."""
    return project(
        _load_ledger(spark, data_dir, output, feeds.VALUE_ENTRIES),
        """file_name, row_no, company_source, batch_date, entry_no, ile_entry_no, posting_date,
        entry_type, item_no, document_no, description, location_code, source_no, source_type,
        invoiced_quantity, valued_quantity, cost_amount_actual, cost_amount_expected,
        sales_amount_actual, sales_amount_expected, cost_per_unit, cost_posted_to_gl, branch_code""",
    )


def load_purchase_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the live company's purchase order lines as exported, with typed columns."""
    return _load_live(spark, data_dir, output, feeds.PURCHASE_ORDERS)


def load_stock(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load stock per item and location, joined to the live item's updated quantity on hand."""
    landing = _read_landing(spark, data_dir)
    store = resolve_output_store(spark, output)
    exports = landing.choose([feeds.STOCK.name, feeds.ITEMS.name], [COMPANIES.live])
    stock_df = store.write(feeds.STOCK.table, load_feed(landing, exports, feeds.STOCK))
    items_df = enrichment.update_qty_on_hand(
        load_feed(landing, exports, feeds.ITEMS), stock_df
    )
    item_qty_df = project(
        store.write(feeds.ITEMS.table, items_df),
        "item_no, qty_on_hand AS item_qty_on_hand",
    )
    return stock_df.drop("row_no").join(item_qty_df, "item_no", "left")


def load_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all locations from the location master and the ledgers, tagged with their origin."""
    landing = _read_landing(spark, data_dir)
    exports = landing.choose(
        [feeds.LOCATIONS.name, feeds.ITEM_LEDGER.name], COMPANIES.all
    )
    live = filter_by_companies(exports, [COMPANIES.live])
    legacy = filter_by_companies(exports, COMPANIES.legacy)
    ledger_feed = feeds.ITEM_LEDGER.only("location_code")
    master_df = load_feed(landing, live, feeds.LOCATIONS)
    merged_df = insert_missing(
        enrichment.build_location_master(
            load_feed(landing, live, ledger_feed), "live_ledger", master_df
        ),
        enrichment.build_location_master(
            load_feed(landing, legacy, ledger_feed), "history_ledger"
        ),
        feeds.LOCATIONS.key,
    )
    return resolve_output_store(spark, output).write(feeds.LOCATIONS.table, merged_df)


def load_partners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the live company's customers and vendors, keeping the last record per key."""
    landing = _read_landing(spark, data_dir)
    store = resolve_output_store(spark, output)
    exports = landing.choose(
        [feeds.CUSTOMERS.name, feeds.VENDORS.name], [COMPANIES.live]
    )

    def load_partner_feed(partner_type: str, feed: Feed) -> DataFrame:
        partners_df = store.write(feed.table, load_feed(landing, exports, feed))
        return with_columns(
            partners_df, kind=f"'{partner_type}'", partner_no=f"{partner_type}_no"
        )

    jobs = [
        lambda: load_partner_feed("customer", feeds.CUSTOMERS),
        lambda: load_partner_feed("vendor", feeds.VENDORS),
    ]
    return project(
        union_by_name(run_concurrently(spark, jobs)),
        """kind, partner_no, name, city, state, country, payment_terms, credit_limit,
        currency_code, lead_time, blocked""",
    )


def load_item_vendor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the live company's vendor catalog, keeping the last record per item and vendor."""
    return _load_live(spark, data_dir, output, feeds.ITEM_VENDORS).drop("row_no")


def load_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the live company's returns to vendors, with typed columns."""
    return _load_live(spark, data_dir, output, feeds.RETURNS)


def load_shipments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the live company's shipment lines, which link shipments to sales orders."""
    return _load_live(spark, data_dir, output, feeds.SHIPMENTS)


def load_lead_times(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the live company's observed lead times, filling missing locations from its ledger."""
    landing = _read_landing(spark, data_dir)
    exports = landing.choose(
        [feeds.LEAD_TIMES.name, feeds.ITEM_LEDGER.name], [COMPANIES.live]
    )
    ledger_feed = feeds.ITEM_LEDGER.only("entry_type", "document_no", "location_code")
    enriched_df = enrichment.enrich_lead_times(
        load_feed(landing, exports, feeds.LEAD_TIMES),
        load_feed(landing, exports, ledger_feed),
    )
    return enrichment.write_with_location_coverage(
        resolve_output_store(spark, output), feeds.LEAD_TIMES.table, enriched_df
    )
