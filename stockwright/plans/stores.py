"""Build the live and history stores from CSV exports, and merge them into the combined store.

Every table is derived solely from the exports and fully overwritten, so a failed job can be
recovered by rerunning it.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.config import COMPANIES, Companies
from stockwright.functions.sql import columns
from stockwright.loading import enrichment, feeds
from stockwright.loading.audit import FileAudit, ValidatedExports
from stockwright.loading.feeds import HISTORY_FEEDS, LEDGER_FEEDS, LIVE_FEEDS, Feed
from stockwright.loading.records import load_feed
from stockwright.operators.frames import with_columns, create_local_df
from stockwright.operators.upserts import insert_missing
from stockwright.planning.state import seed_parameters, read_stored_parameters
from stockwright.session import run_concurrently
from stockwright.sinks.store import METADATA_TABLE, Store, current_timestamp_str
from stockwright.sources.landing import Landing, filter_by_companies

log = logging.getLogger(__name__)

BUILD_MODES = ("historical", "live", "full", "merge")
# Each monthly partition gets one extra salt bucket per this many bytes of total ledger size.
LEDGER_BYTES_PER_BATCH = 2 << 30


class Warehouse:
    """The history, live and combined stores under one root. Analysis jobs read ``combined``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.history = Store(spark, f"{root}/history")
        self.live = Store(spark, f"{root}/live")
        self.combined = Store(spark, f"{root}/combined")


@dataclass
class BuildReport:
    """Audit records for a build's input files, plus its output tables and row counts by feed."""

    files: list[FileAudit] = field(default_factory=list)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)

    def file(self, feed: Feed, company: str) -> FileAudit:
        """Return the audit record for a feed and company, or an empty one if there was no export."""
        matches = (
            f for f in self.files if (f.import_type, f.company) == (feed.name, company)
        )
        return next(matches, FileAudit(None, None, feed.name, company, None, 0, 0, 0))

    def live_account(self, spark: SparkSession, company: str) -> DataFrame:
        """Return each live feed's source file and its counts of rows read, rejected and stored."""
        rows = []
        for feed in LIVE_FEEDS:
            audit = self.file(feed, company)
            counts = (audit.row_count, audit.rows_rejected, self.sizes[feed.name])
            rows.append((feed.name, audit.folder, audit.file_name, *counts))
        schema = """feed STRING, folder STRING, file_name STRING, rows_read BIGINT,
            rows_rejected BIGINT, rows_stored BIGINT"""
        return create_local_df(spark, rows, schema)


class _StoreBuilder:
    """Loads the selected exports for the given companies into a store in a single run."""

    def __init__(
        self,
        landing: Landing,
        store: Store,
        selected_feeds: tuple[Feed, ...],
        companies: Sequence[str],
    ):
        self.landing = landing
        self.store = store
        self.companies = companies
        self.exports = filter_by_companies(
            landing.choose(feeds.names(selected_feeds), companies), companies
        )
        self.report = BuildReport()
        available = {(export.feed, export.company) for export in self.exports}
        for missing in sorted(
            {(f.name, company) for f in selected_feeds for company in companies}
            - available
        ):
            log.warning("No %s export for %s; it adds no rows", *missing)

    def rows(self, feed: Feed) -> DataFrame:
        return load_feed(self.landing, self.exports, feed)

    def write(
        self, feed: Feed, df: DataFrame | None = None, **metric_exprs: str
    ) -> DataFrame:
        df = self.rows(feed) if df is None else df
        written_df, metrics = self.store.write_measured(
            feed.table, df, size="count(*)", **metric_exprs
        )
        log.info("Wrote %s: %s", self.store.path(feed.table), metrics)
        self.report.tables[feed.name], self.report.sizes[feed.name] = (
            written_df,
            metrics["size"],
        )
        return written_df

    def run(self, build_type: str, jobs: Sequence[Callable[[], object]]) -> BuildReport:
        """Read and validate the exports once, then run ``jobs`` to load the accepted records."""
        with self.store.staging() as staging:
            validated = ValidatedExports(self.landing, self.exports, staging)
            self.landing = validated.accepted
            self.store.begin_rebuild()
            audit_job = partial(validated.quarantine_rejects, self.store)
            self.report.files, *_ = run_concurrently(
                self.store.spark, [audit_job, *jobs]
            )
        self.store.write_metadata(
            built_at=current_timestamp_str(),
            type=build_type,
            companies=",".join(self.companies),
        )
        return self.report


def build_live(
    landing: Landing, store: Store, companies: Companies = COMPANIES
) -> BuildReport:
    """Overwrite the live company's twelve tables. A feed with no export produces an empty table.

    Planning parameters saved in the store are preserved; the rest are seeded with defaults.
    """
    builder = _StoreBuilder(landing, store, LIVE_FEEDS, [companies.live])

    def write_ledger_and_dependents() -> None:
        ledger = builder.write(feeds.ITEM_LEDGER)
        locations = enrichment.build_location_master(
            ledger, "live_ledger", builder.rows(feeds.LOCATIONS)
        )
        lead_times = enrichment.enrich_lead_times(
            builder.rows(feeds.LEAD_TIMES), ledger
        )
        run_concurrently(
            store.spark,
            [
                partial(builder.write, feeds.LOCATIONS, locations),
                partial(
                    builder.write,
                    feeds.LEAD_TIMES,
                    lead_times,
                    located="count(location_code)",
                ),
            ],
        )

    def write_stock_and_items() -> None:
        stock = builder.write(feeds.STOCK)
        builder.write(
            feeds.ITEMS, enrichment.update_qty_on_hand(builder.rows(feeds.ITEMS), stock)
        )

    linked_feeds = (
        feeds.ITEM_LEDGER,
        feeds.LOCATIONS,
        feeds.LEAD_TIMES,
        feeds.STOCK,
        feeds.ITEMS,
    )
    independent_jobs = [
        partial(builder.write, feed) for feed in LIVE_FEEDS if feed not in linked_feeds
    ]
    seed_job = partial(seed_parameters, store)
    return builder.run(
        "live",
        [
            write_ledger_and_dependents,
            write_stock_and_items,
            *independent_jobs,
            seed_job,
        ],
    )


def build_history(
    landing: Landing, store: Store, companies: Companies = COMPANIES
) -> BuildReport:
    """Overwrite the legacy items, ledgers and locations, loading companies in the configured order."""
    builder = _StoreBuilder(landing, store, HISTORY_FEEDS, companies.legacy)

    def write_ledger_and_locations() -> None:
        ledger = builder.write(feeds.ITEM_LEDGER)
        builder.write(
            feeds.LOCATIONS, enrichment.build_location_master(ledger, "history_ledger")
        )

    independent_jobs = [
        partial(builder.write, feed) for feed in (feeds.ITEMS, feeds.VALUE_ENTRIES)
    ]
    return builder.run("historical", [write_ledger_and_locations, *independent_jobs])


def _merge_table(warehouse: Warehouse, feed: Feed) -> int:
    df = warehouse.live.read(feed.table)
    if warehouse.history.has(feed.table):
        df = insert_missing(df, warehouse.history.read(feed.table, df.schema), feed.key)
    return warehouse.combined.write_measured(feed.table, df, size="count(*)")[1]["size"]


def _merge_ledger(warehouse: Warehouse, feed: Feed, store_names: Sequence[str]) -> int:
    """Overwrite the given store partitions of a combined ledger, subpartitioned by ``posting_month``."""
    live_df = warehouse.live.read(feed.table)
    num_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))

    def overwrite_partition(store_name: str) -> None:
        source = getattr(warehouse, store_name)
        table_exists = source.has(feed.table)
        df = (
            source.read(feed.table, live_df.schema)
            if table_exists
            else live_df.limit(0)
        )
        num_buckets = 1 + (
            source.path(feed.table).size() // LEDGER_BYTES_PER_BATCH
            if table_exists
            else 0
        )
        salted_key = columns("posting_month", f"pmod(hash(row_no), {num_buckets})")
        df = with_columns(df, posting_month="trunc(posting_date, 'month')").repartition(
            num_partitions, *salted_key
        )
        writer = df.write.partitionBy("posting_month")
        folder = warehouse.combined.path(feed.table) / f"store={store_name}"
        writer.option("partitionOverwriteMode", "static").parquet(
            str(folder), mode="overwrite"
        )
        if not any(name.startswith("posting_month=") for name in folder.names()):
            live_df.limit(0).write.parquet(
                str(folder / "posting_month=1970-01-01")
            )  # Preserve the schema

    run_concurrently(
        warehouse.spark,
        [partial(overwrite_partition, store_name) for store_name in store_names],
    )
    return warehouse.combined.read(feed.table, live_df.schema).count()


def merge_stores(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild the combined store and return the row count of each feed's table.

    Live items and locations take precedence over historical ones. Ledgers are unioned and
    partitioned by month; their historical partitions are rewritten only after a new history build.
    """
    live = warehouse.live
    history = warehouse.history
    combined = warehouse.combined
    live_build, history_build, last_merge = run_concurrently(
        warehouse.spark, [live.metadata, history.metadata, combined.metadata]
    )
    if "built_at" not in live_build:
        raise FileNotFoundError(
            f"No finished live store at {live.root}; build it first"
        )
    if not history.root.exists():
        log.warning("No history store at %s; merging live data only", history.root)
    elif "built_at" not in history_build:
        raise RuntimeError(
            f"The last build of {history.root} did not finish; run it again"
        )

    history_version = history_build.get("built_at", "")
    store_names = (
        ["live"]
        if last_merge.get("history_built_at") == history_version
        else ["live", "history"]
    )

    def merge_feed(feed: Feed) -> int:
        if feed in LEDGER_FEEDS:
            return _merge_ledger(warehouse, feed, store_names)
        return _merge_table(warehouse, feed)

    combined.begin_rebuild()
    jobs = [partial(merge_feed, feed) for feed in LIVE_FEEDS]
    *row_counts, _ = run_concurrently(
        warehouse.spark,
        [*jobs, lambda: seed_parameters(combined, read_stored_parameters(live))],
    )
    combined.write_metadata(
        type="combined",
        merged_at=current_timestamp_str(),
        live_refreshed=live_build["built_at"],
        history_built_at=history_version,
        companies=",".join(
            metadata["companies"]
            for metadata in (live_build, history_build)
            if metadata
        ),
    )
    return dict(zip(feeds.names(LIVE_FEEDS), row_counts))


def build(
    landing: Landing,
    warehouse: Warehouse,
    mode: str = "live",
    companies: Companies = COMPANIES,
) -> dict[str, dict[str, int]]:
    """Build the history store, the live store, both (``full``) or neither, and then merge.

    Returns the row counts by feed for each store that was written.
    """
    if mode not in BUILD_MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(BUILD_MODES)}")
    build_jobs = {}
    if mode in ("historical", "full"):
        build_jobs["history"] = partial(
            build_history, landing, warehouse.history, companies
        )
    if mode in ("live", "full"):
        build_jobs["live"] = partial(build_live, landing, warehouse.live, companies)
    reports = run_concurrently(warehouse.spark, build_jobs.values())
    row_counts = {store: report.sizes for store, report in zip(build_jobs, reports)}
    if mode == "historical" and not warehouse.live.has(METADATA_TABLE):
        log.warning("No live store yet; the history will be merged once there is one")
        return row_counts
    return {**row_counts, "combined": merge_stores(warehouse)}
