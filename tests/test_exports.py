"""Tests for CSV exports of ERP tables and API pages: round trips, reruns and failures."""

import csv
from pathlib import Path

import pytest
from stockwright.functions.dates import period
from stockwright.loading import feeds
from stockwright.loading.records import load_feed
from stockwright.plans.analysis import diagnose_spend
from stockwright.plans.api_export import export_pages
from stockwright.plans.erp_export import export_feeds, export_report
from stockwright.plans.queries import api_store_refresh
from stockwright.plans.stores import Warehouse, build
from stockwright.sinks.files import SharedPath
from stockwright.sources.erp import ParquetErp
from stockwright.sources.landing import ExportFolders
from tests.odd_rows import EDGE_CASE_TEXT
from tests.support import (
    AS_OF,
    make_item_card,
    configured,
    export,
    fingerprint,
    create_df,
    page,
    collect_sorted_rows,
    write_tables,
)


def read_export(export_dir: Path) -> list[dict]:
    records = []
    for part_file in sorted(export_dir.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_text_round_trips_and_rerun_overwrites_export(spark, tmp_path):
    descriptions = [EDGE_CASE_TEXT, "a\rb", "ends in \\", '"', "#1", "日本語", "", None]
    item_cards = [
        make_item_card(str(i), description=text) for i, text in enumerate(descriptions)
    ]
    old_data_dir = write_tables(
        tmp_path / "before", item_master=[make_item_card("GONE")]
    )
    new_data_dir = write_tables(tmp_path / "after", item_master=item_cards)
    for data_dir in (old_data_dir, new_data_dir):
        export_feeds(
            ParquetErp(spark, data_dir),
            tmp_path / "out",
            AS_OF,
            ["Items"],
            ["MAIN", "ALDER"],
        )

    exported_records = read_export(tmp_path / "out/Items_MAIN_20250618.csv")
    assert [record["Description"] for record in exported_records] == [
        text or "" for text in descriptions
    ]
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "Items_ALDER_20250618.csv",
        "Items_MAIN_20250618.csv",
        "_withdrawn",
    ]
    landing = ExportFolders(spark, tmp_path / "out")
    loaded_df = load_feed(landing, landing.choose(["Items"]), feeds.ITEMS)
    expected = [(str(i), (text or "").strip()) for i, text in enumerate(descriptions)]
    assert collect_sorted_rows(loaded_df, "item_no description") == expected


def test_company_failure_is_isolated_and_preserves_previous_export(spark, tmp_path):
    class FailingErp(ParquetErp):
        def table(self, name, companies):
            return (
                super()
                .table(name, companies)
                .filter("assert_true(company != 'BIRCH') IS NULL")
            )

    data_dir = write_tables(
        tmp_path,
        item_master=[make_item_card("A"), make_item_card("B", company="BIRCH")],
    )
    results = export_feeds(
        FailingErp(spark, data_dir), tmp_path / "out", AS_OF, ["Items"]
    )

    report_df = export_report(SharedPath(spark, str(tmp_path / "out")), results)
    expected = [("ALDER", 0), ("BIRCH", None), ("CEDAR", 0), ("MAIN", 1)]
    assert collect_sorted_rows(report_df, "company row_count") == expected
    published_files = ExportFolders(spark, tmp_path / "out").choose(["Items"])
    assert {file.company for file in published_files} == {"ALDER", "CEDAR", "MAIN"}

    export_feeds(
        ParquetErp(spark, data_dir), tmp_path / "out", AS_OF, ["Items"], ["BIRCH"]
    )
    [rerun_result] = export_feeds(
        FailingErp(spark, data_dir), tmp_path / "out", AS_OF, ["Items"], ["BIRCH"]
    )
    assert rerun_result.error
    landing = ExportFolders(spark, tmp_path / "out")
    items_df = load_feed(landing, landing.choose(["Items"], ["BIRCH"]), feeds.ITEMS)
    assert collect_sorted_rows(items_df, "item_no") == [("B",)]


def test_unknown_feeds_and_endpoints_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown feeds"):
        export_feeds(ParquetErp(spark, str(tmp_path)), tmp_path, AS_OF, ["Payroll"])
    with pytest.raises(ValueError, match="Unknown endpoints"):
        export_pages(create_df(spark, "api_pages", []), tmp_path, ["payroll"])


def test_api_exports_load_in_record_order_and_incomplete_pulls_are_not_published(
    spark, tmp_path
):
    complete_pull = [
        page(
            "sku",
            [{"Item_No": " A ", "Inventory": n + i} for i in (0, 1)],
            day="2025-06-17",
        )
        for n in range(0, 60, 2)
    ]
    # The truncated page and the path traversal source name are synthetic.
    incomplete_pull = [
        page("sku", body)
        for body in ([{"Item_No": "B"}], '{"value":[', [{"Item_No": "C"}])
    ]
    traversal_page = page("sku", [{"Item_No": "D"}], source="/../../x")
    pages_df = create_df(
        spark,
        "api_pages",
        [*reversed(complete_pull), complete_pull[0], *incomplete_pull, traversal_page],
    )
    no_coalesce_settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_settings):
        report_df = export_pages(pages_df, tmp_path / "out")

    assert collect_sorted_rows(report_df, "file_name row_count") == [
        ("QoH_/../../x_2025_06_18.csv", None),
        ("QoH_MAIN_2025_06_17.csv", 60),
        ("QoH_MAIN_2025_06_18.csv.partial", 1),
    ]
    assert len(list((tmp_path / "out/QoH_MAIN_2025_06_17.csv").glob("part-*"))) > 1
    landing = ExportFolders(spark, tmp_path / "out")
    stock_df = load_feed(landing, landing.choose(["QoH"]), feeds.STOCK)
    assert collect_sorted_rows(stock_df, "item_no location_code qty_on_hand") == [
        ("A", "", 59)
    ]


def test_rerun_exports_only_changed_pulls_and_unpublishes_failed_pull(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stockwright.operators.frames.BATCH_ROWS", 2)
    pages = [
        page("sku", [{"Item_No": "A"}], day=f"2025-06-{day}")
        for day in (15, 16, 17, 18)
    ]
    export_pages(create_df(spark, "api_pages", pages), tmp_path)
    original_mtimes = fingerprint(tmp_path / "QoH_MAIN_2025_06_16.csv")
    (tmp_path / "QoH_MAIN_2025_06_15.csv").rename(tmp_path / "elsewhere")

    pages += [
        page("sku", [{"Item_No": "B"}], day="2025-06-17"),
        page("sku", None, http_status=408),
    ]
    assert collect_sorted_rows(
        export_pages(create_df(spark, "api_pages", pages), tmp_path),
        "file_name row_count",
    ) == [
        ("QoH_MAIN_2025_06_15.csv", 1),
        ("QoH_MAIN_2025_06_16.csv", 1),
        ("QoH_MAIN_2025_06_17.csv", 2),
        ("QoH_MAIN_2025_06_18.csv.partial", 1),
    ]
    assert fingerprint(tmp_path / "QoH_MAIN_2025_06_16.csv") == original_mtimes
    published_files = ExportFolders(spark, tmp_path).choose(["QoH"], newest=9)
    assert [file.stamp.day for file in published_files] == [15, 16, 17]


def test_api_refresh_overwrites_with_complete_pulls_and_falls_back_on_failure(
    spark, tmp_path
):
    stock_header = "Item No.,Qty on Hand"
    data_dir = write_tables(
        tmp_path / "tables",
        export_rows=[
            *export("QoH_MAIN_2025_06_18.csv", stock_header, "OLD,100", folder="api"),
            *export("QoH_MAIN_2025_06_18.csv", stock_header, "FALLBACK,200"),
            *export(
                "Items_MAIN_2025_06_18.csv", "No.,Unit Cost", "A,2.5", folder="api"
            ),
            *export("Customers_MAIN_20250618.csv", "Customer No.,Credit Limit", "C,9"),
        ],
        api_pages=[
            page(
                "sku",
                [
                    {"Item_No": "A", "Inventory": 1},
                    {"Item_No": "A", "Inventory": "1,200"},
                    {},
                ],
            ),
            page("sku", [{"Item_No": "B", "Inventory": 5}], "CEDAR"),
            page("item_list", [{"No": "B", "Type": "Inventory", "Blocked": False}]),
            page("item_list", None, http_status=408),
            page("customers", [], day="2025-06-01"),
        ],
    )
    for _ in range(2):
        report_df = api_store_refresh(spark, data_dir, str(tmp_path / "out"))
        assert report_df.count() == 12
        assert collect_sorted_rows(
            report_df.filter("control_total IS NOT NULL OR feed = 'PO'")
        ) == [
            ("Customers", "api", "Customers_MAIN_2025_06_01.csv", True, 2, 0, 0, 0, 0),
            ("ILE", None, None, False, 0, 0, 0, 0, 0),
            ("Items", "api", "Items_MAIN_2025_06_18.csv", False, 1, 1, 0, 1, 2.5),
            ("PO", None, None, False, 0, 0, 0, 0, None),
            ("QoH", "api", "QoH_MAIN_2025_06_18.csv", True, 2, 3, 1, 1, 1200),
        ]
