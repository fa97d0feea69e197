"""Tests for store builds, merges, refreshes and rollups, and cursor-based incremental ledger pulls."""

from datetime import date

import pytest

from stockwright import cli
from stockwright.functions.dates import period
from stockwright.planning.state import save_settings, read_stored_parameters
from stockwright.plans import analysis, ledger_pull, refresh, stores
from stockwright.plans.rollup import roll_up_history
from stockwright.sinks.store import Store
from stockwright.sources.erp import ParquetErp
from stockwright.sources.landing import LandedTable
from tests.support import (
    AS_OF,
    make_item_card,
    export,
    fingerprint,
    create_df,
    append_file,
    make_ledger_entry,
    collect_sorted_rows,
    make_value_entry,
    write_tables,
)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Set up a warehouse from a small ERP dataset as of a week ago, then add one ERP ledger entry."""
    root = tmp_path_factory.mktemp("site")
    erp_dir = write_tables(
        root / "erp",
        item_master=[
            make_item_card("A", unit_cost=2),
            make_item_card("A", company="ALDER", unit_cost=9),
        ],
        item_ledger=[
            make_ledger_entry("A", -4),
            make_ledger_entry(" ", -1),
            *(
                make_ledger_entry("A", 10, "2015-03-01", company="ALDER", entry_type=0)
                for _ in range(2)
            ),
        ],
        value_entries=[
            make_value_entry("A", 30, "2015-03-01", company="ALDER"),
            make_value_entry("A", 1500, source_no="V1"),
            make_value_entry("A", -8, entry_type=1),
        ],
    )
    path_args = [erp_dir, str(root / "exports"), str(root)]
    assert cli.main(["setup", *path_args, "--as-of", "2025-06-11"]) == 0
    append_file(erp_dir, "item_ledger", [make_ledger_entry("A", -3, "2025-06-17")])
    return path_args, stores.Warehouse(spark, str(root))


def test_daily_refresh_is_idempotent_and_preserves_history(spark, site):
    path_args, warehouse = site
    history_paths = (
        warehouse.history.root,
        warehouse.combined.path("item_ledger") / "store=history",
    )
    history_fingerprints = list(map(fingerprint, history_paths))

    for _ in range(2):
        assert cli.main(["refresh", *path_args, "--as-of", "2025-06-18"]) == 0

    assert (
        all(history_fingerprints)
        and list(map(fingerprint, history_paths)) == history_fingerprints
    )
    assert collect_sorted_rows(
        refresh.compute_monthly_control_totals(warehouse.combined)
    ) == [
        ("ILE", "ALDER", "2015-03", 2, 20),
        ("ILE", "MAIN", "2025-06", 2, -7),
        ("ValueEntry", "ALDER", "2015-03", 1, 30),
        ("ValueEntry", "MAIN", "2025-06", 1, 1500),
    ]
    assert collect_sorted_rows(
        warehouse.combined.read("items"), "item_no unit_cost"
    ) == [("A", 2)]
    assert {"ILE_MAIN_20250611.csv", "ILE_MAIN_20250618.csv"} < {
        *Store(spark, path_args[1]).root.names()
    }
    assert "posting_month=2015-03-01" in history_paths[1].names()
    assert {"merged_at", "live_refreshed"} < warehouse.combined.metadata().keys()
    rejected_row = warehouse.live.read("quarantine").filter("feed = 'ILE'").first()
    assert (rejected_row.reason, rejected_row.record[:20]) == (
        "missing_key",
        "2025-06-02,Sale,,, ,",
    )


def test_analysis_runs_on_combined_store(spark, site):
    _, warehouse = site
    diagnosis_df = analysis.diagnose_spend(
        warehouse.combined, period("ytd", AS_OF), ["v1"]
    )
    assert collect_sorted_rows(diagnosis_df, "vendor_no receipt_rows ledger_text") == [
        ("V1", 0, "$1.5K")
    ]

    empty_dfs = [
        create_df(spark, table, []) for table in ("planner_edits", "app_settings")
    ]
    parameters = read_stored_parameters(warehouse.combined, {"ss_days_a": "7"})
    worksheet_df = analysis.plan(
        warehouse.combined, *empty_dfs, date(2025, 6, 11), parameters
    )
    assert collect_sorted_rows(
        worksheet_df, "item_no abc_class ss_days qty_on_hand"
    ) == [("A", "A", 7, 16)]


def test_demand_spikes_and_supplier_scores_use_loaded_feeds(spark, store):
    lines_by_feed = {
        "ILE": [
            "Posting Date,Entry Type,Document No.,Item No.,Location Code,Quantity,Source No.",
            *["2025-06-02,Sale,SH1,A,01,-1,C2"] * 9,
            "2025-06-03,sale,SH2,A,01,-50,C1",
            "2025-05-05,0,R1,A,01,8,V1",
            "2025-05-09,0,RT1,A,01,-2,V1",
        ],
        "Customers": ["Customer No.,Name", "C1,Big Buyer"],
        "SalesLines": ["Shipment No,SO No,Item No", "SH2,SO9,A"],
        "PO": ["PO No.,Quantity,Quantity Received", "P1,10,8"],
        "ReturnReceipts": [
            "Return Receipt No.,Vendor No.,Posting Date,Item No.,Quantity",
            "RT1,V1,5/9/2025,A,2",
        ],
        "ObservedLT": [
            "Item No.,Vendor No.,Receipt No.,PO No.,Actual Receipt Date,Actual Lead Time Days,"
            "Days Variance,Qty Received",
            "A,V1,R1,P1,2025-05-05,9,-1,8",
        ],
    }
    export_rows = [
        row
        for feed in lines_by_feed
        for row in export(f"{feed}_MAIN_20250618.csv", *lines_by_feed[feed])
    ]
    stores.build_live(LandedTable(create_df(spark, "export_rows", export_rows)), store)

    spikes_df = analysis.log_spikes(store, AS_OF, read_stored_parameters(store))
    assert collect_sorted_rows(spikes_df, "quantity customer_name order_no") == [
        (50, "Big Buyer", "SO9")
    ]
    scores_df = analysis.score_suppliers(store)
    assert collect_sorted_rows(
        scores_df, "location_code otd_pct fill_rate_pct return_pct"
    ) == [("01", 100, 80, 25)]


def test_rollup_reads_history_store_without_modifying_it(site, store):
    _, warehouse = site
    history_fingerprint = fingerprint(warehouse.history.root)
    report_df = roll_up_history(warehouse.history, store)

    assert collect_sorted_rows(report_df, "source_rows target_rows control_total") == [
        (1, 1, 30),
        (2, 1, 20),
    ]
    assert fingerprint(warehouse.history.root) == history_fingerprint
    assert collect_sorted_rows(store.read("legacy_items"), "item_no unit_cost") == [
        ("A", 9)
    ]
    assert store.metadata().keys() == {
        "source",
        "source_bytes",
        "built_at",
        "build_seconds",
    }


@pytest.mark.parametrize(
    "column",
    [
        "item_no",
        "location_code",
        "posting_date",
        "entry_type",
        "quantity",
        "cost_amount_actual",
    ],
)
def test_rollup_fails_before_writing_if_column_is_missing(
    spark, tmp_path, store, column
):
    source = Store(spark, str(tmp_path / "source"))
    for table in ("item_ledger", "value_entries"):
        source.write(table, create_df(spark, table, []).drop(column))
    with pytest.raises(ValueError, match=rf"\['{column}'\].*available.*entry_no"):
        roll_up_history(source, store)
    assert not store.root.exists()
    with pytest.raises(ValueError, match="store of its own"):
        roll_up_history(source, source)


def test_rollup_resolves_actual_cost_column_by_erp_caption(spark, tmp_path, store):
    source = Store(spark, str(tmp_path / "source"))
    value_entries_df = create_df(
        spark,
        "value_entries",
        [make_value_entry("A", 30, company="ALDER", cost_amount_expected=7)],
    )
    source.write("item_ledger", create_df(spark, "item_ledger", []))
    source.write(
        "value_entries",
        value_entries_df.withColumnRenamed(
            "cost_amount_actual", "Cost Amount (Actual)"
        ),
    )
    assert collect_sorted_rows(roll_up_history(source, store), "control_total") == [
        (0,),
        (30,),
    ]


def test_rebuild_preserves_saved_parameters_and_spend_precision(spark, tmp_path):
    header = "Item No.,Vendor No.,Receipt No.,Actual Receipt Date,Actual Lead Time Days"
    header += ",Qty Received,Unit Cost"
    records = ("A,FINE,R1,2025-05-05,9,0.004,1000", "A,HUGE,R2,2025-05-05,9,2e13,1")
    landing = LandedTable(
        create_df(
            spark,
            "export_rows",
            export("ObservedLT_MAIN_20250618.csv", header, *records),
        )
    )
    warehouse = stores.Warehouse(spark, str(tmp_path))
    save_settings(
        warehouse.live, [("ss_days_a", 12), ("ss_days_b", 3), ("ss_days_a", 14)]
    )
    save_settings(warehouse.combined, [("ss_days_b", 4)])
    with pytest.raises(ValueError, match="Unknown planning parameters"):
        save_settings(warehouse.live, [("ss_days_c", 1), ("colour", "red")])
    stores.build(landing, warehouse, "live")

    parameters = read_stored_parameters(warehouse.combined)
    assert (parameters.ss_days_a, parameters.ss_days_b, parameters.ss_days_c) == (
        14,
        4,
        20,
    )
    spend_df = analysis.reconcile_spend(warehouse.combined, period("ytd", AS_OF))
    assert collect_sorted_rows(spend_df, "vendor_no raw_spend") == [
        ("FINE", 4),
        ("HUGE", 2e13),
    ]


def test_live_build_handles_missing_feeds_and_history(spark, tmp_path):
    export_rows = [
        *export("Items_MAIN_20250618.csv", "No.", "A", "B"),
        *export(
            "QoH_MAIN_20250618.csv",
            "ItemNo,LocationCode,QtyOnHand",
            "A,2,5",
            "A,1,3",
            "C,1,9",
        ),
    ]
    warehouse = stores.Warehouse(spark, str(tmp_path))
    row_counts = stores.build(
        LandedTable(create_df(spark, "export_rows", export_rows)), warehouse, "live"
    )

    assert row_counts["combined"] == {
        **dict.fromkeys(row_counts["live"], 0),
        "Items": 2,
        "QoH": 3,
    }
    items_df = warehouse.combined.read("items")
    assert collect_sorted_rows(items_df, "item_no qty_on_hand total_qty_on_hand") == [
        ("A", 3, 8),
        ("B", 0, 0),
    ]
    assert "posting_date" in warehouse.combined.read("item_ledger").columns
    assert warehouse.live.metadata()["companies"] == "MAIN"

    warehouse.history.write("items", items_df)
    with pytest.raises(RuntimeError, match="did not finish"):
        stores.merge_stores(warehouse)
    warehouse.live.begin_rebuild()
    with pytest.raises(FileNotFoundError, match="No finished live store"):
        stores.merge_stores(warehouse)


def test_export_failure_aborts_refresh_before_writing_stores(spark, tmp_path):
    warehouse = stores.Warehouse(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="exports failed"):
        refresh.refresh(
            ParquetErp(spark, str(tmp_path / "gone")), str(tmp_path), warehouse, AS_OF
        )
    assert not warehouse.live.root.exists()


def test_interrupted_ledger_pull_resumes_without_gaps_or_duplicates(
    spark, store, monkeypatch
):
    def pull_entries(*entries):
        pulled_df = ledger_pull.pull_new_entries(
            create_df(spark, "item_ledger", entries), store, AS_OF
        )
        return collect_sorted_rows(pulled_df, "company entry_no old_cursor new_cursor")

    def fail_cursor_save(*_):
        raise ConnectionError("stopped before the cursor was saved")

    first_entry = make_ledger_entry("A", 1, entry_no=10)
    out_of_window_entry = make_ledger_entry("A", 1, "2021-06-18", entry_no=11)
    backdated_entry = make_ledger_entry("A", 1, "2021-06-19", entry_no=12)
    later_entries = [
        make_ledger_entry("A", 1, entry_no=13),
        make_ledger_entry("A", 1, entry_no=3, company="007"),
    ]

    assert pull_entries(first_entry, out_of_window_entry) == [("MAIN", 10, 0, 10)]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ledger_pull, "save_cursors", fail_cursor_save)
        pull_entries(first_entry, backdated_entry)
    assert pull_entries(first_entry, backdated_entry, *later_entries) == [
        ("007", 3, 0, 3),
        ("MAIN", 12, 10, 13),
        ("MAIN", 13, 10, 13),
    ]
    assert pull_entries(first_entry, backdated_entry, *later_entries) == []
    assert collect_sorted_rows(store.read("item_ledger"), "entry_no") == [
        (3,),
        (10,),
        (12,),
        (13,),
    ]
    with pytest.raises(ValueError, match="entry_no"):
        ledger_pull.pull_new_entries(
            create_df(spark, "item_ledger", []).drop("entry_no"), store, AS_OF
        )
