"""Boundary tests for purchasing and inventory valuation against hand-calculated expected results."""

from itertools import count

from stockwright.extracts.queries import observed_lead_times, purchase_order_lines
from stockwright.history.queries import inventory_turns
from stockwright.purchasing.queries import (
    kpi_snapshot,
    ledger_value_crosscheck,
    order_fill_rate,
    spend_selected_vendors,
)
from tests.support import (
    make_ledger_entry,
    collect_sorted_rows,
    make_value_entry,
    write_tables,
)

_line_numbers = count(1)


def header(stage: str, number: str, **fields) -> dict:
    defaults = {
        "document_type": int(stage in ("open", "archive")),
        "occurrence": 0,
        "version_no": 0,
    }
    return {
        "company": "MAIN",
        "stage": stage,
        "document_no": number,
        **defaults,
        **fields,
    }


def line(stage: str, number: str, item_no: str, quantity, **fields) -> dict:
    line_fields = {
        "line_no": next(_line_numbers),
        "line_type": 2,
        "item_no": item_no,
        "quantity": quantity,
    }
    return header(stage, number, **(line_fields | fields))


def test_lead_times_use_latest_order_occurrence_and_range_from_1_to_365_days(
    spark, tmp_path
):
    receipt_dates = {
        "same day": "2024-01-01",
        "next day": "2024-01-02",
        "as promised": "2024-01-11",
    }
    receipt_dates |= {"a year": "2024-12-31", "over a year": "2025-01-01"}
    due_dates = {
        "expected_receipt_date": "1753-01-01",
        "requested_receipt_date": "2024-01-11",
    }
    input_dir = write_tables(
        tmp_path,
        purchase_headers=[
            header("archive", "P1", occurrence=1, order_date="2023-12-01"),
            header("archive", "P1", occurrence=2, order_date="2024-01-01", **due_dates),
            header("archive", "P2", occurrence=1, order_date="2024-01-01"),
            *(
                header("receipt", receipt_no, order_no="P1", posting_date=day)
                for receipt_no, day in receipt_dates.items()
            ),
            header("receipt", "no promise", order_no="P2", posting_date="2024-01-05"),
        ],
        purchase_lines=[
            line("receipt", receipt_no, "A", 1)
            for receipt_no in (*receipt_dates, "no promise")
        ],
    )
    actual = collect_sorted_rows(
        observed_lead_times(spark, input_dir),
        "receipt_no actual_days days_variance on_time",
    )
    assert actual == [
        ("a year", 365, 355, False),
        ("as promised", 10, 0, True),
        ("next day", 1, -9, True),
        ("no promise", 4, None, None),
    ]


def test_open_line_is_late_from_day_after_due_date(spark, tmp_path):
    received_fields = {
        "quantity_received": 5,
        "quantity_invoiced": 2,
        "outstanding_quantity": 0,
    }
    input_dir = write_tables(
        tmp_path,
        purchase_headers=[
            header(
                "open",
                "due",
                order_date="2023-06-18",
                expected_receipt_date="2025-06-18",
                vendor_order_no=" ",
            ),
            header(
                "open",
                "late",
                order_date="2025-06-01",
                requested_receipt_date="2025-06-17",
                vendor_order_no="7",
            ),
            header("open", "too old", order_date="2023-06-17"),
        ],
        purchase_lines=[
            *(
                line("open", po_no, "open", 1, outstanding_quantity=1)
                for po_no in ("due", "late", "too old")
            ),
            line(
                "open",
                "late",
                "received",
                5,
                direct_unit_cost=0,
                unit_cost_lcy=4,
                **received_fields
            ),
            line("open", "late", "freight", 1, line_type=1),
        ],
    )
    columns = "po_no item_no is_late days_late unconfirmed unit_cost qty_rni rni_value"
    assert collect_sorted_rows(purchase_order_lines(spark, input_dir), columns) == [
        ("due", "open", False, 0, True, 0, None, None),
        ("late", "open", True, 1, False, 0, None, None),
        ("late", "received", False, 1, False, 4, 3, 0),
    ]


def test_fill_rate_caps_receipts_at_ordered_quantity_per_item(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        purchase_headers=[
            *(header("archive", "P1", version_no=version) for version in (1, 2)),
            header("archive", "empty"),
            header("receipt", "R1", order_no="P1"),
        ],
        purchase_lines=[
            line("archive", "P1", "A", 99, version_no=1),
            *(line("archive", "P1", item, 10, version_no=2) for item in "AB"),
            *(
                line("receipt", "R1", *item_and_qty)
                for item_and_qty in (("A", 30), ("B", 2), ("B", 3), ("B", -4), ("C", 7))
            ),
        ],
    )
    fill_rates = collect_sorted_rows(
        order_fill_rate(spark, input_dir), "po_no ordered_qty filled_qty fill_pct"
    )
    assert fill_rates == [("P1", 20, 15, 75), ("empty", 0, 0, None)]


def test_value_entries_join_to_ledger_entries_within_same_company(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        item_ledger=[
            *(
                make_ledger_entry(
                    "A", 1, entry_type=0, entry_no=entry_no, source_no="V1"
                )
                for entry_no in (1, 2)
            ),
            make_ledger_entry("A", -1, entry_no=3),
        ],
        value_entries=[
            make_value_entry("A", 100, item_ledger_entry_no=1, source_no="V1"),
            make_value_entry("A", 20, item_ledger_entry_no=1),
            make_value_entry("A", 3, item_ledger_entry_no=1, entry_type=2),
            make_value_entry("A", 5, item_ledger_entry_no=3, source_no="V1"),
            make_value_entry(
                "A", 7, item_ledger_entry_no=2, source_no="V1", company="ALDER"
            ),
        ],
    )
    assert collect_sorted_rows(ledger_value_crosscheck(spark, input_dir)) == [
        ("ALDER", "V1", 0, 0, 1, 0, 7, 7),
        ("MAIN", "", 0, 0, 0, 0, 20, 20),
        ("MAIN", "V1", 2, 1, 0, 123, 105, -18),
    ]


def test_kpi_equal_to_goal_is_on_target(spark, tmp_path):
    def make_open_order(po_no, buyer, due_date):
        return header(
            "open",
            po_no,
            order_date="2025-01-01",
            purchaser_code=buyer,
            expected_receipt_date=due_date,
        )

    uninvoiced_fields = {
        "quantity_received": 3,
        "quantity_invoiced": 1,
        "direct_unit_cost": 4,
    }
    input_dir = write_tables(
        tmp_path,
        purchase_headers=[
            make_open_order("P1", "B1", "2025-06-17"),
            make_open_order("P2", "B1", None),
            make_open_order("P3", "B2", None),
        ],
        purchase_lines=[
            *(
                line("open", po_no, "A", 1, outstanding_quantity=1)
                for po_no in ("P1", "P2")
            ),
            line("open", "P3", "A", 3, outstanding_quantity=0, **uninvoiced_fields),
        ],
        app_settings=[
            {"kind": "buyer", "code": "B1", "label": "Named"},
            {"kind": "kpi_goal", "code": "late_line_pct", "amount": 50},
            {"kind": "kpi_goal", "code": "rni_value", "amount": 7.99},
        ],
    )
    assert collect_sorted_rows(
        kpi_snapshot(spark, input_dir), "buyer kpi_key actual on_target"
    ) == [
        ("B2", "late_line_pct", None, None),
        ("B2", "rni_value", 8, False),
        ("B2", "unconfirmed_pct", None, None),
        ("Named", "late_line_pct", 50, True),
        ("Named", "rni_value", 0, True),
        ("Named", "unconfirmed_pct", 100, None),
    ]


def test_selected_vendors_include_periods_without_spend(spark, tmp_path):
    entries = [
        make_value_entry("A", 1000, day, source_no="V1")
        for day in ("2024-06-17", "2024-06-18", "2025-12-31")
    ]
    spend_df = spend_selected_vendors(
        spark, write_tables(tmp_path, value_entries=entries), vendors=["v1", "none"]
    )
    assert (
        collect_sorted_rows(spend_df.filter("vendor_no = 'NONE'"), "ledger_text")
        == [("—",)] * 4
    )
    assert collect_sorted_rows(
        spend_df.filter("vendor_no = 'V1'"), "period ledger_text"
    ) == [
        ("calendar_year", "$1.0K"),
        ("last_year", "$2.0K"),
        ("rolling_12m", "$1.0K"),
        ("ytd", "—"),
    ]


def test_inventory_turns_average_twelve_month_end_balances_including_inactive_months(
    spark, tmp_path
):
    entries = [
        make_value_entry("A", 100, "2024-05-31", cost_amount_expected=20),
        make_value_entry(
            "A", -60, "2024-12-01", entry_type=1, sales_amount_expected=105
        ),
        make_value_entry("A", 999, "2025-06-01"),
        make_value_entry("idle", -5, "2020-01-01"),
        *(make_value_entry("gone", cost, "2020-01-01") for cost in (5, -5)),
    ]
    assert collect_sorted_rows(
        inventory_turns(spark, write_tables(tmp_path, value_entries=entries))
    ) == [
        ("A", "001", 120, 60, 90, 105, 60, 60 / 90, 0.5),
        ("idle", "001", -5, -5, -5, 0, 0, None, None),
    ]
