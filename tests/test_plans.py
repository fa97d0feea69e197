"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from functools import partial

import pytest

from stockwright import catalog
from tests.support import configured, get_executed_plan

JOBS = catalog.discover_jobs()
JOBS["spend_selected_vendors"] = partial(
    JOBS["spend_selected_vendors"], vendors=["V1", "V2"]
)
UNTRUNCATED_PLAN_SETTINGS = {
    "spark.sql.maxMetadataStringLength": "5000",
    "spark.sql.debug.maxToStringFields": "500",
}


@pytest.mark.parametrize(
    ("job", "table", "pushed", "unread"),
    [
        ("spend_selected_vendors", "value_entries", "In(source_no", "item_no"),
        ("spend_selected_vendors", "purchase_headers", "In(vendor_no", "vendor_name"),
        (
            "spend_diagnosis",
            "purchase_headers",
            "(posting_date,2025-01-01)",
            "vendor_name",
        ),
        ("aging_overstock", "item_ledger", "(posting_date,2024-12-18)", "description"),
        ("backlog_order_summary", "api_pages", "EqualTo(pull_date,", "fetched_at"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, data_dir, job, table, pushed, unread
):
    with configured(spark, UNTRUNCATED_PLAN_SETTINGS):
        plan = get_executed_plan(JOBS[job](spark, data_dir))
    scans = re.findall(
        rf"{table}\.parquet.*PushedFilters: (.*), ReadSchema: (.*)", plan
    )
    assert any(pushed in filters for filters, _ in scans)
    assert not any(unread in read_schema for _, read_schema in scans)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("monthly_value", 1),
        ("vendor_invoice_reconciliation", 1),
        ("demand_history_trailing", 2),
        ("item_customer_counts", 2),
    ],
)
def test_ledger_jobs_use_partial_aggregation_and_expected_shuffle_count(
    spark, data_dir, job, shuffles
):
    *downstream_stages, scan_stage = get_executed_plan(
        JOBS[job](spark, data_dir)
    ).split("Exchange")
    assert len(downstream_stages) == shuffles
    assert not downstream_stages or "partial_" in scan_stage


def test_each_endpoint_is_parsed_once(spark, data_dir):
    with configured(spark, UNTRUNCATED_PLAN_SETTINGS):
        assert (
            get_executed_plan(JOBS["backlog_order_summary"](spark, data_dir)).count(
                "from_json("
            )
            == 5
        )


@pytest.mark.parametrize(
    "job",
    [
        "item_vendor_catalog",
        "vendor_spend_four_ways",
        "aging_overstock",
        "backlog_order_summary",
    ],
)
def test_jobs_do_not_force_broadcast_of_unbounded_tables(spark, data_dir, job):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_executed_plan(JOBS[job](spark, data_dir))
