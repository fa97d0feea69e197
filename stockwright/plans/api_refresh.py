"""Refresh the live store from landed web API pages in a single run."""

from pyspark.sql import DataFrame

from stockwright.config import COMPANIES, Companies
from stockwright.functions.sql import decimal_sum, literal
from stockwright.loading import feeds
from stockwright.loading.feeds import LIVE_FEEDS
from stockwright.operators.frames import project, union_by_name, aggregate_by
from stockwright.plans.api_export import export_pages
from stockwright.plans.stores import build_live
from stockwright.sinks.store import Store
from stockwright.sources.landing import ExportFolders, Landing, LayeredLanding
from stockwright.sources.snapshots import PRIMARY

# Control total column for reconciling with the ERP, for each API feed that has one.
CONTROL_COLUMNS = {
    feeds.ITEM_LEDGER.name: "quantity",
    feeds.STOCK.name: "qty_on_hand",
    feeds.ITEMS.name: "unit_cost",
    feeds.CUSTOMERS.name: "credit_limit",
}


def refresh_from_pages(
    pages: DataFrame,
    base_landing: Landing,
    export_folder: str,
    store: Store,
    companies: Companies = COMPANIES,
) -> DataFrame:
    """Publish the live company's pulls to ``export_folder``, rebuild its store and report on each feed.

    Published files overlay the primary folder of ``base_landing`` and override files of the same
    name. An incomplete pull or failed export overrides nothing, so its feed falls back to the
    best remaining candidate file.
    """
    export_results = export_pages(
        pages.filter(f"source_system = {literal(companies.live)}"), export_folder
    )
    landing = LayeredLanding(ExportFolders(store.spark, export_folder), base_landing)
    report = build_live(landing, store, companies)

    published = project(
        export_results.filter("complete AND row_count IS NOT NULL"),
        f"{literal(PRIMARY)} AS folder, file_name, true AS is_pulled",
    )
    candidates = landing.candidates(feeds.names(LIVE_FEEDS), [companies.live])
    control_totals = union_by_name(
        project(
            report.tables[feed],
            f"'{feed}' AS feed, coalesce({decimal_sum(column)}, 0) AS control_total",
        )
        for feed, column in CONTROL_COLUMNS.items()
    )
    return project(
        report.live_account(store.spark, companies.live)
        .join(published, ["folder", "file_name"], "left")
        .join(aggregate_by(candidates, ["feed"], files="count(*)"), "feed", "left")
        .join(control_totals, "feed", "left"),
        """feed, folder, file_name, coalesce(is_pulled, false) AS from_pull,
        coalesce(files, 0) AS candidate_files, rows_read, rows_rejected, rows_stored, control_total""",
    )
