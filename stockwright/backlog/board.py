"""Daily backlog review board across all API and spreadsheet sources."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from stockwright.backlog import pacing, reviews, summaries, table
from stockwright.functions.sql import amount, is_in
from stockwright.operators.frames import with_columns, project
from stockwright.operators.joins import lookup_join
from stockwright.sinks.store import Store
from stockwright.sources.landing import Landing
from stockwright.sources.settings import budget_map

GRID_TABLE = "backlog_orders"
PROJECTION_TABLE = "projection_history"


def build_order_grid(backlog: DataFrame, edits: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the stored backlog to one row per order, with its buyers, vendors and latest review."""

    def concat_distinct(column: str) -> str:
        return f"array_join(sort_array(collect_set(nullif({column}, ''))), '; ')"

    orders = summaries.compute_order_totals(
        with_columns(backlog, outstanding_amount=amount("outstanding_amount")),
        as_of,
        header="min_by(struct(origin, salesperson, order_date), line_no)",
        buyer_names=concat_distinct("buyer_name"),
        vendor_names=concat_distinct("vendor_name"),
    )
    return reviews.with_latest_review(
        project(orders, "* EXCEPT (header), header.*"), edits
    )


def refresh_review_board(
    pages: DataFrame,
    landing: Landing,
    edits: DataFrame,
    settings: DataFrame,
    store: Store,
    as_of: date,
    spreadsheet_sources: Sequence[str] = (),
) -> DataFrame:
    """Refresh the backlog, overwrite the order grid and the day's projection, and return the grid.

    A source is loaded from its spreadsheet export if it is in ``spreadsheet_sources`` or has no complete
    API pull. Reviews are never modified, so they persist across daily refreshes.
    """
    _, pulls = table.refresh_from_api(
        pages.filter(f"NOT {is_in('source_system', spreadsheet_sources)}"), store
    )
    backlog = table.import_spreadsheets(landing, store, skip=pulls, in_cents=True)
    grid = store.write(GRID_TABLE, build_order_grid(backlog, edits, as_of))
    projection_snapshot = store.write_snapshot(
        PROJECTION_TABLE,
        pacing.compute_month_end_projection(grid, settings, as_of),
        as_of,
    )
    projection_lookup = budget_map(settings).join(
        projection_snapshot, "budget_group", "left"
    )
    return project(
        lookup_join(grid, projection_lookup, ["location_code"]),
        """source_system, document_no, origin, customer_no, salesperson, order_date, budget_group,
        buyer_names, vendor_names, location_codes, line_count, total_amount, in_stock_amount,
        on_po_amount, needs_po_amount, in_work_amount, earliest_ship, latest_ship, mixed_ship_dates,
        days_late, answer, projected_month_end AS group_projected_month_end""",
    )
