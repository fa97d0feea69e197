"""Tests for planning jobs against hand-calculated expected results."""

import csv
import math

import pytest

from stockwright.config import PlanningParameters
from stockwright.planning import queries
from stockwright.planning.state import upsert_edits, upsert_settings
from stockwright.sources.settings import budget_map
from stockwright.sources.tables import read_table
from tests.support import (
    make_item_card,
    edit,
    create_df,
    make_ledger_entry,
    page,
    collect_sorted_rows,
    make_sales_line,
    write_tables,
)

WORKING_DAYS = 182 * 252 / 365


def sales(item_no: str, num_entries: int, customers: int = 5) -> list[dict]:
    return [
        make_ledger_entry(item_no, -10, source_no=f"C{i % customers}")
        for i in range(num_entries)
    ]


def make_supplement_edit(item_no: str, **supplement) -> dict:
    return edit("item_supplement", item_no, supplement=supplement)


def test_safety_stock_uses_method_configured_for_abc_xyz_class(spark, tmp_path):
    service_levels = {
        "AZ": (0.99, "statistical"),
        "BZ": (0.3, "statistical"),
        "CZ": (1, "Statistical"),
    }
    input_dir = write_tables(
        tmp_path,
        item_ledger=[
            make_ledger_entry(item, -12, "2025-05-05", location_code=None)
            for item in "abcd"
        ],
        item_master=[
            make_item_card("a", unit_cost=80, lead_time_calc="2m"),
            make_item_card("b", unit_cost=15),
            make_item_card("c", unit_cost=5, lead_time_calc="soon"),
        ],
        app_settings=[
            {"kind": "service_level", "code": code, "amount": amount, "label": label}
            for code, (amount, label) in service_levels.items()
        ],
    )
    expected_days_method = (
        "C",
        "Z",
        0.95,
        "days",
        5,
        pytest.approx(12 / WORKING_DAYS * 20),
    )
    assert collect_sorted_rows(
        queries.service_level_safety_stock(spark, input_dir)
    ) == [
        (
            "a",
            "",
            "A",
            "Z",
            0.99,
            "statistical",
            60,
            pytest.approx(2.326347874 * math.sqrt(11 * 2)),
        ),
        ("b", "", "B", "Z", 0.3, "statistical", 5, 0),
        ("c", "", *expected_days_method),
        ("d", "", *expected_days_method),
    ]


def test_replenishment_plan_uses_custom_parameters(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        item_ledger=sales("a", 5),
        item_master=[make_item_card("a", unit_cost=1, order_multiple=2.5)],
    )
    parameters = PlanningParameters(
        ile_lookback_days=73,
        working_days_year=250,
        order_freq_a=5,
        one_bin_adu_threshold=0.99,
    )
    plan_df = queries.replenishment_plan(spark, input_dir, parameters=parameters)
    assert collect_sorted_rows(
        plan_df, "adu reorder_point min_order_qty system_type"
    ) == [(1, 15, 5, "2-bin")]


def test_stocking_recommendation_reflects_demand_risk_and_planner_overrides(
    spark, tmp_path
):
    cases = {
        "regular": (sales("regular", 6), {}, "Stock"),
        "rare": (sales("rare", 2), {}, "Do not stock"),
        "contract": (sales("contract", 1), {"customer_contract_flag": True}, "Stock"),
        "direct": (sales("direct", 9), {"drop_ship_only": True}, "Do not stock"),
        "stuck": (sales("stuck", 9, customers=1), {"nncr_flag": True}, "Review"),
        "bulky": (sales("bulky", 9), {"physical_space_available": False}, "Review"),
        "forced": (sales("forced", 1), {"stocking_override": " stock "}, "Stock"),
        "banned": (
            sales("banned", 9),
            {"stocking_override": "Do not stock"},
            "Do not stock",
        ),
        "returned": (
            [make_ledger_entry("returned", 5) for _ in range(9)],
            {},
            "Do not stock",
        ),
    }
    input_dir = write_tables(
        tmp_path,
        item_ledger=[row for rows, _, _ in cases.values() for row in rows]
        + sales("unknown", 9),
        item_master=[make_item_card(item, unit_cost=1) for item in cases],
        planner_edits=[
            make_supplement_edit(item, **fields)
            for item, (_, fields, _) in cases.items()
            if fields
        ],
    )
    rows_by_item = {
        row.item_no: row
        for row in queries.stocking_recommendation(spark, input_dir).collect()
    }

    expected = {
        item: recommendation for item, (_, _, recommendation) in cases.items()
    } | {"unknown": "Review"}
    assert {
        item: row.stocking_recommendation for item, row in rows_by_item.items()
    } == expected
    assert rows_by_item["stuck"].stocking_flags == "non-cancellable; few customers"
    assert (
        rows_by_item["regular"].bin1_trigger
        == rows_by_item["regular"].reorder_point
        > 0
    )
    assert (
        rows_by_item["banned"].bin1_trigger
        == rows_by_item["banned"].bin2_replenish
        == 0
    )


@pytest.mark.parametrize(
    "job", [queries.stocking_recommendation, queries.item_calculator]
)
def test_planner_overrides_apply_without_recent_demand(spark, tmp_path, job):
    inactive_items = ("forced", "contract", "plain", "left out", "disputed")
    input_dir = write_tables(
        tmp_path,
        item_ledger=[
            *(
                make_ledger_entry(item, 4, "2020-01-01", entry_type=0)
                for item in inactive_items
            ),
            make_ledger_entry("forced", 0, "2020-01-01", location_code="002"),
            *sales("busy but left out", 9),
        ],
        item_master=[
            make_item_card(item) for item in (*inactive_items, "busy but left out")
        ],
        planner_edits=[
            *(
                make_supplement_edit(item, stocking_override="Stock")
                for item in ("forced", "never moved", "disputed")
            ),
            make_supplement_edit("contract", customer_contract_flag=True),
            *(
                edit("item_exclusion", item, excluded=True, location_code="001")
                for item in ("left out", "busy but left out", "disputed")
            ),
        ],
    )
    actual = collect_sorted_rows(
        job(spark, input_dir),
        "item_no location_code stocking_recommendation bin2_replenish",
    )
    assert actual == [
        ("busy but left out", "001", "Excluded", 0),
        ("contract", "001", "Stock", 1),
        ("disputed", "001", "Review", 0),
        ("forced", "001", "Stock", 1),
        ("forced", "002", "Stock", 1),
        ("left out", "001", "Excluded", 0),
        ("never moved", "", "Stock", 1),
        ("plain", "001", "Do not stock", 0),
    ]


@pytest.mark.parametrize("batch_rows", [1000, 3])
def test_exclusions_prefer_manual_edit_then_first_matching_rule(
    spark, tmp_path, monkeypatch, batch_rows
):
    monkeypatch.setattr("stockwright.operators.frames.BATCH_ROWS", batch_rows)
    rules = [
        ("description", "contains", "", False),
        ("colour", "=", "", True),
        ("description", "contains", "50%", True),
        ("item_no", "starts_with", "X-", True),
        ("vendor_no", "in", "v1, V2", True),
        ("unit_cost", "<", "0.01", True),
        ("unit_cost", ">", "many", True),
    ]
    item_cards = [
        make_item_card("x-1", description="50% off"),
        make_item_card("x-2", description="500"),
        make_item_card("listed", vendor_no="v2"),
        make_item_card("cheap", unit_cost=0.0099),
        make_item_card("on the limit", unit_cost=0.01),
        make_item_card("x-by hand"),
    ]
    rule_fields = ("field_name", "operator", "field_value", "is_active")
    input_dir = write_tables(
        tmp_path,
        item_ledger=[
            make_ledger_entry(item, 1)
            for item in (*(c["item_no"] for c in item_cards), "x-no card")
        ],
        item_master=item_cards,
        planner_edits=[
            edit("item_exclusion", "x-by hand", excluded=True, location_code="001")
        ],
        app_settings=[
            {
                "kind": "exclusion_rule",
                "code": f"R{n}",
                "rule": dict(zip(rule_fields, rule)),
            }
            for n, rule in enumerate(rules)
        ],
    )
    assert dict(
        collect_sorted_rows(
            queries.item_exclusions(spark, input_dir), "item_no excluded_by"
        )
    ) == {
        "x-1": "R2",
        "x-2": "R3",
        "listed": "R4",
        "cheap": "R5",
        "on the limit": None,
        "x-by hand": "manual",
        "x-no card": None,
    }


def test_planning_export_and_purchase_proposals_round_and_compare_exactly(
    spark, tmp_path
):
    parameters = PlanningParameters(
        ile_lookback_days=365, working_days_year=200, default_resch_period="1M"
    )
    vendor_catalog = [
        {"vendor_no": vendor, "last_direct_cost": cost}
        for vendor, cost in (("V", 0), ("V", 3), ("W", 1))
    ]
    items = (
        "at the point",
        "above",
        "sold ahead",
        "cannot be bought",
        "unwanted",
        "blocked",
    )
    input_dir = write_tables(
        tmp_path,
        # Each item has its own location and usage of 20.1 per 200 days: 1.005 in 10 days, 1.5075 in 15.
        item_ledger=[
            *(make_ledger_entry(item, -20.1, location_code=item) for item in items),
            *(
                make_ledger_entry(item, 21.61, entry_type=0, location_code=item)
                for item in items
            ),
            make_ledger_entry("above", 0.01, entry_type=0, location_code="above"),
        ],
        item_master=[
            make_item_card(
                item,
                unit_cost=5,
                vendor_no="V",
                vendor_catalog=vendor_catalog if item == "sold ahead" else None,
            )
            | {
                "blocked": item == "blocked",
                "purchasing_blocked": item == "cannot be bought",
            }
            for item in items
        ],
        planner_edits=[
            make_supplement_edit("unwanted", stocking_override="Do not stock")
        ],
        api_pages=[
            page(
                "sales_lines",
                [
                    make_sales_line(
                        f"S{n}",
                        No="sold ahead",
                        Location_Code="sold ahead",
                        Drop_Shipment=not n,
                    )
                ],
            )
            for n in range(3)
        ],
    )
    policies_df = queries.erp_planning_export(
        spark, input_dir, parameters=parameters, output=str(tmp_path / "out")
    )
    part_files = (tmp_path / "out/ItemPlanning_MAIN_20250618.csv").glob("part-*")
    exported_rows = [
        row
        for file in part_files
        for row in csv.reader(file.read_text("utf-8").splitlines()[1:])
    ]
    expected_policy = [
        "V",
        "5D",
        "Fixed Reorder Qty",
        "10D",
        "1M",
        "1.01",
        "1.51",
        "2.00",
        "3.51",
    ]
    assert sorted(exported_rows) == [
        [item, item, *expected_policy] for item in sorted(items[:4])
    ]
    assert [list(map(str, row)) for row in collect_sorted_rows(policies_df)] == sorted(
        exported_rows
    )

    proposals_df = queries.purchase_proposals(spark, input_dir, parameters=parameters)
    actual = collect_sorted_rows(
        proposals_df,
        "item_no net_position order_qty order_value day(expected_receipt_date)",
    )
    assert actual == [
        ("at the point", 1.51, 2, 10, 23),
        ("sold ahead", -2.49, 6, 18, 23),
    ]


def test_item_calculator_includes_items_with_demand_or_stock(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        item_ledger=[
            *sales("busy", 6),
            make_ledger_entry("busy", 100, entry_type=0),
            *sales("sold out", 1),
            make_ledger_entry(
                "dusty", 4, "2020-01-01", entry_type=0, location_code=None
            ),
            make_ledger_entry("gone", 0, "2020-01-01"),
        ],
        item_master=[
            make_item_card("busy", unit_cost=2),
            make_item_card("dusty", unit_cost=3),
        ],
        planner_edits=[edit("item_exclusion", "dusty", excluded=True)],
    )
    columns = (
        "item_no abc_class stocking_recommendation stock_value aging_flag excluded"
    )
    assert collect_sorted_rows(queries.item_calculator(spark, input_dir), columns) == [
        ("busy", "A", "Stock", 80, False, False),
        ("dusty", "C", "Excluded", 12, True, True),
        ("sold out", "C", "Do not stock", None, False, False),
    ]


def test_upsert_edits_is_idempotent_and_ignores_stale_edits(spark, store):
    old_review = edit("order_review", "S1", "2025-06-01", notes="old")
    box_edit = edit("box_qty", "A", box_qty=6)
    new_review = edit("order_review", "S1", "2025-06-02", ship_this_month="Yes")
    for batch in ([new_review, box_edit], [old_review], [old_review, new_review], []):
        state_df = upsert_edits(store, create_df(spark, "planner_edits", batch))
        assert collect_sorted_rows(state_df, "edit_id notes") == [
            (box_edit["edit_id"], None),
            (new_review["edit_id"], None),
        ]


def test_interrupted_upsert_recovers_without_data_loss(spark, store, monkeypatch):
    def truncate_partition_and_fail(self, table, rows, column, values):
        partition_dir = self.path(table) / f"{column}={values[0]}"
        rows.drop(column).limit(0).write.parquet(str(partition_dir), mode="overwrite")
        raise ConnectionError(
            "stopped between dropping a partition and moving the new one in"
        )

    first_df, second_df, third_df = (
        create_df(spark, "planner_edits", [edit("box_qty", item)]) for item in "ABC"
    )
    upsert_edits(store, first_df)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(type(store), "replace_values", truncate_partition_and_fail)
        upsert_edits(store, second_df)
    assert collect_sorted_rows(upsert_edits(store, third_df), "ref_no") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_settings_are_upserted_by_code_and_readable_as_input_table(spark, store):
    for groups in ({"001": "North", "002": "North"}, {"002": "South"}):
        rows = [
            {"kind": "budget_map", "code": code, "budget_group": groups[code]}
            for code in groups
        ]
        upsert_settings(store, create_df(spark, "app_settings", rows))
    settings_df = read_table(spark, str(store.root), "app_settings")
    assert collect_sorted_rows(budget_map(settings_df)) == [
        ("001", "North"),
        ("002", "South"),
    ]
