"""Tests for reading CSV records, export folders and API records, and resolving the checkpoint directory."""

import csv
import io
import random
from itertools import accumulate
from types import SimpleNamespace

import pytest

from stockwright.extracts.api_feeds import profile_fields
from stockwright.extracts.queries import table_profile
from stockwright.loading import feeds
from stockwright.loading.audit import ValidatedExports
from stockwright.loading.records import load_feed, validate_records
from stockwright.operators.frames import create_local_df
from stockwright.sinks.files import SharedPath
from stockwright.sinks.scratch import get_checkpoint_dir
from stockwright.sources.column_names import conform_columns
from stockwright.sources.csv_files import read_header, read_records
from stockwright.sources.csv_records import Layouts, split_record_expr
from stockwright.sources.landing import ExportFolders, LandedTable
from stockwright.sources.tables import read_table
from tests.support import (
    configured,
    export,
    create_df,
    make_ledger_entry,
    page,
    get_executed_plan,
    collect_sorted_rows,
    write_tables,
)


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(4)
    rows = [
        [
            "".join(rng.choices('ab ,""\n\r\\é😀\uffff', k=rng.randrange(5)))
            for _ in range(1 + n % 6)
        ]
        for n in range(500)
    ] + [['"' * 20_000, "x" * 100_000]]
    records = []
    for row_no, fields in enumerate(rows):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        records.append((row_no, buffer.getvalue().removesuffix("\r\n")))

    records_df = create_local_df(spark, records, "number INT, record STRING")
    assert dict(
        records_df.selectExpr("number", split_record_expr("record")).collect()
    ) == dict(enumerate(rows))


@pytest.mark.parametrize("planned", [True, False])
def test_each_record_is_parsed_with_its_own_header(spark, planned):
    export_rows = [
        *export("f", '\ufeff"Item, No.",Unit', " a ,BOX", "b"),
        *export("f", "No,ITEM_NO", 'x,"c" \r'),
        *export("f", "Item No,No.", "x,d,surplus"),
    ]
    layouts = Layouts(row["header"] if planned else None for row in export_rows)
    parsed_df = layouts.attach(create_df(spark, "export_rows", export_rows)).selectExpr(
        layouts.field(["Item No", "No"]) + " AS item",
        layouts.field(["Unit"], "'EA'") + " AS unit",
    )
    assert collect_sorted_rows(parsed_df) == [
        ("a", "BOX"),
        ("b", ""),
        ("c", "EA"),
        ("d", "EA"),
    ]


def test_field_extraction_matches_full_record_split(spark):
    # Synthetic data with short records and stray or unclosed quotes.
    rng = random.Random(5)
    headers = ["A,B,C,D", "D,X,A"]
    rows = [
        (rng.choice(headers), "".join(rng.choices('ab ,,,"\né😀', k=rng.randrange(14))))
        for _ in range(2000)
    ]
    records_df = create_local_df(
        spark, [*rows, (headers[0], None)], "header STRING, record STRING"
    )
    layouts = Layouts(headers)
    fields = {name: [name] for name in "abcde"}
    split_df = layouts.attach(records_df).selectExpr(
        "header", "record", *map(layouts.field, fields.values())
    )
    assert layouts.pick(records_df, fields).collect() == split_df.collect()


def test_validation_does_not_split_records_or_stage_shared_header(spark, store):
    header = "Posting Date,Item No.,Entry Type,Cost Amount (Actual)"
    records = ['2025-06-02,"A,1",0,5', "2025-06-02,B,1,7", "never,C,0,9"]
    export_rows = export("ValueEntry_MAIN_20250618.csv", header, *records)
    landing = LandedTable(
        store.write("landed", create_df(spark, "export_rows", export_rows))
    )
    exports = landing.choose(["ValueEntry"])
    plan = get_executed_plan(
        validate_records(
            landing.records(exports), Layouts([header]), [feeds.VALUE_ENTRIES]
        )
    )
    assert "split(" not in plan

    accepted = ValidatedExports(landing, exports, store).accepted
    staged_rows = collect_sorted_rows(store.read("records"), "record reason header")
    assert staged_rows == [(records[0], None, None), (records[2], "bad_date", None)]
    loaded_df = load_feed(accepted, exports, feeds.VALUE_ENTRIES)
    assert collect_sorted_rows(loaded_df, "item_no cost_amount_actual") == [("A,1", 5)]


def test_ledger_load_avoids_shuffle_and_pushes_down_file_filter(spark, data_dir):
    landing = LandedTable(read_table(spark, data_dir, "export_rows"))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            load_feed(landing, landing.choose(["ILE"], ["MAIN"]), feeds.ITEM_LEDGER)
        )
    assert "Exchange" not in plan
    assert "EqualTo(file_name,ILE_MAIN_" in plan
    assert plan.count("split(record") == 1


def test_export_folders_select_latest_completed_export(spark, tmp_path):
    files = {
        "first/QoH_MAIN_20250101.csv": "Item No.\nOLD",
        "first/QoH_MAIN_2025_02_01.csv": '\ufeffItem No.,Qty on Hand\r\nA,1\r\n"A","1,200"\r\nB\r\n',
        "first/QoH_MAIN_20250301.csv.partial": "Item No.\nBROKE",
        "first/QoH_MAIN_20250401.csv/part-00000.csv": "Item No.\nUNMARKED",
        "second/QoH_MAIN_20250501.csv": "Item No.\nFALLBACK",
        "second/PO_MAIN_20250101.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())

    landing = ExportFolders(spark, tmp_path / "first", tmp_path / "second")
    exports = landing.choose(["QoH", "PO"], ["MAIN"])
    assert [e.file_name for e in exports] == [
        "QoH_MAIN_2025_02_01.csv",
        "PO_MAIN_20250101.csv",
    ]
    stock_df = load_feed(landing, exports, feeds.STOCK)
    assert collect_sorted_rows(stock_df, "item_no qty_on_hand") == [
        ("A", 1200),
        ("B", 0),
    ]
    assert load_feed(landing, exports, feeds.PURCHASE_ORDERS).isEmpty()
    with pytest.raises(FileNotFoundError):
        ExportFolders(spark, tmp_path / "first", tmp_path / "nowhere")


@pytest.mark.parametrize("block_bytes", [61, 700, 1 << 20])
def test_read_records_is_independent_of_input_split_size(spark, tmp_path, block_bytes):
    # Synthetic data with inch marks, stray quotes and embedded newlines that resemble record boundaries.
    fields = [
        "plain",
        '1/2" tee',
        'a""b',
        '"5" pipe',
        '"two\n""lines"""',
        '"a\r\n\nb,c\n"',
        '"\uffff,"',
        '""',
    ]
    rng = random.Random(2)
    records = [",".join(rng.choices(fields, k=rng.randint(1, 5))) for _ in range(60)]
    records[20:20] = ["", "   ", '"' + "\n" * 400 + '",end']
    header = '"No\n.",A,B'
    csv_path = tmp_path / "large.csv"
    csv_path.write_bytes("\r\n".join([header, *records]).encode("utf-8-sig"))

    line_numbers = accumulate(record.count("\n") + 1 for record in [header, *records])
    expected = [
        (n, text, next(csv.reader([text])))
        for n, text in zip(line_numbers, records)
        if text
    ]
    split_settings = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with configured(spark, split_settings):
        actual_df = read_records([SharedPath(spark, str(csv_path))]).selectExpr(
            "row_no", "record", split_record_expr("record")
        )
        assert collect_sorted_rows(actual_df) == expected
    assert read_header(SharedPath(spark, str(csv_path))) == header


def test_long_header_is_not_truncated(spark, tmp_path):
    (tmp_path / "QoH_MAIN_20250101.csv").write_text(
        f'Item No.,"{"x" * 300_000}",Qty on Hand\nA,,5\n'
    )
    landing = ExportFolders(spark, tmp_path)
    assert collect_sorted_rows(
        load_feed(landing, landing.choose(["QoH"]), feeds.STOCK), "qty_on_hand"
    ) == [(5,)]


def test_conform_columns_handles_schema_drift(spark):
    df = create_local_df(
        spark, [(1, 2, 3)], "`Old Quantity` INT, `QUANTITY.` INT, `My Location` INT"
    )
    target_columns = {"quantity": (), "location_code": ("location",), "cost": ()}
    assert collect_sorted_rows(conform_columns(df, target_columns, {"cost": "0"})) == [
        (2, 3, 0)
    ]
    with pytest.raises(ValueError, match=r"\['cost'\].*My Location"):
        conform_columns(df, target_columns)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_profile_fields_counts_duplicate_json_key_once_per_record(spark):
    pages_df = create_df(
        spark,
        "api_pages",
        [page("sku", '{"value":[{"a":1,"b":null,"a":"x"},{"a":2}]}')],
    )
    assert collect_sorted_rows(
        profile_fields(pages_df), "field_name present_count empty_count number_count"
    ) == [
        ("a", 2, 0, 1),
        ("b", 1, 1, 0),
    ]


def test_table_profile_counts_duplicate_rows_and_includes_empty_tables(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, item_ledger=[make_ledger_entry("A", 1, entry_no=7)] * 2
    )
    profile = {
        row[0]: row[1:] for row in collect_sorted_rows(table_profile(spark, input_dir))
    }
    assert len(profile) == 12
    assert profile["export_rows"] == (
        0,
        5,
        "file_name,folder,row_no,header,record",
        "file_name",
        None,
    )
    assert profile["item_ledger"][:2] + profile["item_ledger"][3:] == (
        2,
        21,
        "entry_no",
        "7",
    )
