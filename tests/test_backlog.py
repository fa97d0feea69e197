"""Tests for the persisted backlog, daily snapshots and review queue ranking."""

from datetime import date

from stockwright.backlog import queries
from stockwright.backlog.table import refresh_from_api
from stockwright.operators.frames import create_local_df
from stockwright.sources.api_pages import get_current_pulls
from tests.support import (
    edit,
    export,
    create_df,
    page,
    collect_sorted_rows,
    make_sales_line,
    write_tables,
)


def test_refresh_overwrites_each_source_unless_its_pull_failed(spark, store):
    def refresh(*pages):
        backlog_df, _ = refresh_from_api(create_df(spark, "api_pages", pages), store)
        return collect_sorted_rows(
            backlog_df, "source_system document_no isnotnull(refreshed_at)"
        )

    sources = ("absent", "failed", "new", "shipped/all")
    refresh(
        *(page("sales_lines", [make_sales_line("OLD")], source) for source in sources)
    )
    assert refresh(
        page("sales_lines", [make_sales_line("NEW")], "new"),
        page("sales_orders", None, "new"),
        page("sales_lines", [make_sales_line("HALF")], "failed"),
        page("sales_lines", None, "failed", http_status=408),
        page("sales_lines", [], "shipped/all"),
    ) == [("absent", "OLD", True), ("failed", "OLD", True), ("new", "NEW", True)]


def test_older_pulls_are_read_only_when_newer_pulls_are_malformed(spark):
    # The truncated response bodies are synthetic.
    pages = [page("sales_lines", [], "WHOLE", f"2025-06-{day}") for day in (17, 18)]
    pages += [
        page("sales_lines", "{" if day > 12 else [], "BROKEN", f"2025-06-{day}")
        for day in range(11, 19)
    ]
    pages += [page("sales_lines", "{", "NEVER")]
    is_superseded = (
        "source_system = 'WHOLE' AND day(pull_date) = 17 OR day(pull_date) = 11"
    )
    guarded_df = (
        create_df(spark, "api_pages", pages)
        .repartition(2)
        .selectExpr(
            "* EXCEPT (body)",
            f"if({is_superseded}, raise_error('an old body was read'), body) AS body",
        )
    )
    pulls_df = get_current_pulls(guarded_df, "sales_lines")
    assert collect_sorted_rows(pulls_df, "source_system day(pull_date)") == [
        ("BROKEN", 12),
        ("WHOLE", 18),
    ]


def purchase(
    item_no: str, quantity, due_date: str | None, po_number: str = "P1"
) -> dict:
    return make_sales_line(
        po_number,
        No=item_no,
        Outstanding_Quantity=quantity,
        Expected_Receipt_Date=due_date,
    )


def test_line_due_date_comes_from_purchase_that_covers_its_quantity(spark, tmp_path):
    def make_order(document_no, item_no, quantity, stock=0):
        quantities = {
            "Quantity": quantity,
            "Outstanding_Quantity": quantity,
            "Inventory": stock,
        }
        return make_sales_line(
            document_no, No=item_no, Shipment_Date="2025-06-30", **quantities
        )

    orders = [
        make_order("all", "A", 100),
        make_order("top-up", "A", 100, 99),
        make_order("too many", "A", 101),
    ]
    po_page = page(
        "purchase_lines",
        [purchase("A", 1, "2025-06-20"), purchase("A", 99, "2025-12-01")],
    )
    data_dir = write_tables(
        tmp_path, api_pages=[page("sales_lines", orders), po_page, po_page]
    )
    columns = "document_no string(earliest_po_due) string(latest_po_due) lines_uncovered at_risk_amount"
    assert collect_sorted_rows(
        queries.backlog_purchase_due_dates(spark, data_dir), columns
    ) == [
        ("all", "2025-06-20", "2025-12-01", 0, 10),
        ("too many", "2025-06-20", "2025-12-01", 1, 10),
        ("top-up", "2025-06-20", "2025-06-20", 0, 0),
    ]


def test_shortages_are_netted_exactly_and_report_next_purchase_order(spark, tmp_path):
    demand = [("A", 0.1, 0), ("A", 0.2, 0.1), ("B", 10, 2), ("C", 1e30, 0)]
    lines = [
        make_sales_line(
            f"S{n}", No=item_no, Outstanding_Quantity=quantity, Inventory=stock
        )
        for n, (item_no, quantity, stock) in enumerate(demand)
    ]
    purchases = [purchase("A", 0.1, "2025-06-18")] * 2 + [
        purchase("B", 0, "2025-01-01", "P0")
    ]
    purchases += [
        purchase("B", 1, None),
        purchase("B", 1, "2025-06-17", "P3"),
        purchase("B", 1, "2025-06-17", "P2"),
    ]
    data_dir = write_tables(
        tmp_path,
        api_pages=[page("sales_lines", lines), page("purchase_lines", purchases)],
    )
    assert collect_sorted_rows(
        queries.backlog_shortage(spark, data_dir),
        "item_no total_po shortage po_number po_late",
    ) == [
        ("A", 0.2, 0, "P1", False),
        ("B", 3, 5, "P2", True),
        ("C", 0, 1e30, None, False),
    ]


def test_review_board_and_projection_cover_api_and_spreadsheet_sources(
    spark, tmp_path, store
):
    def make_setting(kind, code, day=None, **fields):
        return {
            "kind": kind,
            "code": code,
            "budget_group": "North",
            "on_date": day,
            **fields,
        }

    header = (
        "Document No.,Line No.,Location Code,Outstanding Quantity,Outstanding Amount"
    )
    header += ",Buyer Name,Vendor Name"
    data_dir = write_tables(
        tmp_path,
        api_pages=[
            page("sales_lines", [make_sales_line("S1"), make_sales_line("S2")], source)
            for source in ("MAIN", "DELTA")
        ],
        export_rows=[
            *export(
                "OpenOrders_DELTA_20250618.csv",
                header,
                "D1,2,002,1,1.005,ann,",
                "D1,1,001,1,2.675,Bo,V",
            ),
            *export("OpenOrders_EAST_20250618.csv", header, "E1,1,009,1,4,,"),
            *export("OpenOrders_MAIN_20250618.csv", header, "IGNORED,1,001,1,4,,"),
        ],
        planner_edits=[
            edit("order_review", document_no, ship_this_month=" yes")
            for document_no in ("S1", "D1", "E1")
        ],
        app_settings=[
            make_setting("budget_map", "001"),
            make_setting("pacing", "a", "2025-06-01", amount=1, shipped_not_invoiced=1),
            make_setting(
                "pacing", "b", "2025-06-01", amount=2000, shipped_not_invoiced=100
            ),
            make_setting("mtd_invoiced", "c", "2025-06-17", amount=900),
            make_setting("mtd_invoiced", "d", "2025-06-18", amount=1000),
            make_setting("mtd_invoiced", "e", "2025-06-19", amount=5000),
        ],
    )
    board_df = queries.backlog_review_board(spark, data_dir, output=str(store.root))
    columns = "document_no origin buyer_names vendor_names string(total_amount)"
    columns += " string(group_projected_month_end)"
    assert collect_sorted_rows(board_df, columns) == [
        ("D1", "spreadsheet", "Bo; ann", "V", "3.69", "1113.69"),
        ("E1", "spreadsheet", "", "", "4.00", None),
        ("S1", "api", "", "", "10.00", "1113.69"),
        ("S2", "api", "", "", "10.00", "1113.69"),
    ]
    assert collect_sorted_rows(
        store.read("backlog"), "round(sum(outstanding_amount),6)"
    ) == [(27.69,)]
    api_only_df = queries.month_end_projection(spark, data_dir)
    assert collect_sorted_rows(api_only_df.drop("snapshot_date")) == [
        ("North", 2000, 0, 1000, 100, 20, 1120, 1120, -880)
    ]


def test_snapshot_overwrites_only_its_own_date(spark, store):
    def write_snapshot(day, *values):
        df = create_local_df(
            spark, [(day, v) for v in values], "snapshot_date DATE, actual INT"
        )
        return collect_sorted_rows(store.write_snapshot("history", df, day), "actual")

    monday = date(2025, 6, 16)
    tuesday = date(2025, 6, 17)
    write_snapshot(monday, 1)
    write_snapshot(tuesday, 2, 3)
    assert write_snapshot(tuesday, 4) == [(4,)]
    assert collect_sorted_rows(store.read("history"), "snapshot_date actual") == [
        (monday, 1),
        (tuesday, 4),
    ]
    assert write_snapshot(tuesday) == []


def test_review_queue_ranks_overdue_high_value_unreviewed_orders_first(spark, tmp_path):
    def make_order(document_no, shipment_date, amount=1000, stock=9):
        return make_sales_line(
            document_no,
            Shipment_Date=shipment_date,
            Line_Amount=amount,
            Inventory=stock,
        )

    expected_queue = [
        make_order("late and short", "2025-05-01", stock=0),
        make_order("late", "2025-05-01"),
        make_order("due soon", "2025-06-25"),
        make_order("far off", "2025-12-01"),
        make_order("far off and small", "2025-12-01", amount=50),
        make_order("decided long ago", "2025-12-01"),
        make_order("credit without a date", None, amount=-5),
        make_order("late but just decided", "2025-05-01", amount=1_000_000),
    ]
    data_dir = write_tables(
        tmp_path,
        api_pages=[page("sales_lines", expected_queue[::-1])],
        planner_edits=[
            edit("order_review", "late but just decided", ship_this_month="Yes"),
            edit(
                "order_review", "decided long ago", "2025-04-01", ship_this_month="No"
            ),
        ],
    )
    ranked = collect_sorted_rows(
        queries.order_review_priority(spark, data_dir),
        "priority_rank document_no reasons",
    )
    assert [row[:2] for row in ranked] == [
        (i, order["Document_No"]) for i, order in enumerate(expected_queue, 1)
    ]
    assert ranked[0][2] == "unreviewed; overdue; needs purchase order"
