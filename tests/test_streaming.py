"""Tests that streams match batch results for any micro-batch split and recover from interruptions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from stockwright.streaming import queries
from stockwright.streaming.queries import STREAMS
from tests.support import (
    fingerprint,
    append_file,
    make_ledger_entry,
    page,
    collect_sorted_rows,
    make_sales_line,
    make_value_entry,
)

JOBS = {
    "ledger": queries.ledger_page_stream,
    "exports": queries.export_folder_stream,
    "stock": queries.stock_on_hand_stream,
    "spend": queries.vendor_spend_stream,
    "backlog": queries.backlog_source_stream,
    "receipts": queries.receipt_invoice_stream,
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between table writes and batch commit."""
    (commits_dir,) = output_dir.glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_zero_balance_is_removed_from_output_but_retains_state(spark, tmp_path, store):
    def process_entry(quantity, posting_date):
        append_file(
            tmp_path, "item_ledger", [make_ledger_entry("A", quantity, posting_date)]
        )
        balances_df = STREAMS["stock"].catch_up(str(tmp_path), store)
        return collect_sorted_rows(
            balances_df, "qty_on_hand entry_count string(last_posting_date)"
        )

    assert process_entry(5, "2025-06-01") == [(5, 1, "2025-06-01")]
    assert process_entry(-5, "2025-06-02") == []
    assert process_entry(2, "2019-01-01") == [(2, 3, "2025-06-02")]


def test_running_stream_updates_table_and_rewrites_only_affected_buckets(
    spark, tmp_path, store
):
    append_file(
        tmp_path, "item_ledger", [make_ledger_entry(f"I{n}", 5) for n in range(100)]
    )
    query = STREAMS["stock"].start(str(tmp_path), store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        for n in range(4):
            files_before = fingerprint(store.path("stock_balances"))
            append_file(tmp_path, "item_ledger", [make_ledger_entry(f"I{n}", -5)])
            query.processAllAvailable()
            files_after = fingerprint(store.path("stock_balances"))
            changed_buckets = {
                file.parent
                for file, _ in files_before.items() ^ files_after.items()
                if file.suffix == ".parquet"
            }
            assert (
                len(changed_buckets) == 1 and len(files_after) == len(files_before) > 8
            )
            assert store.read("stock_balances").count() == 99 - n
    finally:
        query.stop()


def test_receipt_stream_keeps_file_count_stable_and_skips_unaffected_partitions(
    spark, tmp_path, store
):
    receipts = [
        make_ledger_entry("A", 10, entry_type=0, entry_no=entry_no)
        for entry_no in (1, 2, 5_000_000)
    ]
    append_file(tmp_path, "item_ledger", receipts)
    file_counts = set()
    unaffected_fingerprints = set()
    for invoiced_qty in (1, 2, 3, 4):
        append_file(
            tmp_path,
            "value_entries",
            [make_value_entry("A", 7, item_ledger_entry_no=1, invoiced_quantity=1)],
        )
        matches_df = STREAMS["receipts"].catch_up(str(tmp_path), store)
        assert collect_sorted_rows(matches_df, "entry_no invoiced_qty") == [
            (1, invoiced_qty),
            (2, 0),
            (5_000_000, 0),
        ]
        files = fingerprint(store.path("receipt_postings")) | fingerprint(
            store.path("receipt_matches")
        )
        file_counts.add(len(files))
        unaffected_fingerprints.add(
            frozenset(
                item for item in files.items() if item[0].parent.name == "block=5"
            )
        )
    assert len(file_counts) == len(unaffected_fingerprints) == 1 and all(
        unaffected_fingerprints
    )


def test_late_page_from_older_pull_does_not_modify_backlog(spark, tmp_path, store):
    fingerprints = []
    for pull_date in ("2025-06-18", "2025-06-17"):
        append_file(
            tmp_path,
            "api_pages",
            [page("sales_lines", [make_sales_line(pull_date)], day=pull_date)],
        )
        backlog_df = STREAMS["backlog"].catch_up(str(tmp_path), store)
        assert collect_sorted_rows(backlog_df, "document_no") == [("2025-06-18",)]
        fingerprints.append(fingerprint(store.path("backlog")))
    assert fingerprints[0] == fingerprints[1]


def test_backlog_falls_back_to_last_valid_pull_after_malformed_page(
    spark, tmp_path, store
):
    def process_pages(*pages):
        append_file(tmp_path, "api_pages", pages)
        return collect_sorted_rows(
            STREAMS["backlog"].catch_up(str(tmp_path), store), "document_no salesperson"
        )

    assert process_pages(
        page("sales_lines", [make_sales_line("OLD")], day="2025-06-17"),
        page("sales_lines", [make_sales_line("NEW")]),
        page("sales_lines", [make_sales_line("ONLY")], "OTHER"),
    ) == [("NEW", None), ("ONLY", None)]
    assert process_pages(
        page("sales_lines", None),
        page("sales_lines", None, "OTHER"),
        page(
            "sales_orders", [{"No": "OLD", "Created_By": "someone"}], day="2025-06-17"
        ),
    ) == [("OLD", "someone")]


def test_malformed_pages_and_invalid_entries_are_quarantined(spark, tmp_path, store):
    valid_record = {"Entry_No": 1, "Item_No": "A", "Posting_Date": "2025-01-01"}
    records = [valid_record, *({**valid_record, field: ""} for field in valid_record)]
    append_file(
        tmp_path, "api_pages", [page("item_ledger", records), page("item_ledger", None)]
    )

    assert collect_sorted_rows(
        STREAMS["ledger"].catch_up(str(tmp_path), store), "entry_no"
    ) == [(1,)]
    assert collect_sorted_rows(store.read("ledger_page_quarantine"), "reason") == [
        ("malformed_body",)
    ]
    reasons = collect_sorted_rows(store.read("ledger_record_quarantine"), "reason")
    assert reasons == [("bad_date",), ("bad_entry_no",), ("missing_item",)]
