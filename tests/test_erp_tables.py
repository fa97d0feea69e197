"""Tests for ingesting native ERP tables from Parquet copies and a stubbed JDBC source."""

import json

import duckdb
import pytest

from stockwright import cli
from stockwright.extracts.masters import explode_catalog_entries
from stockwright.operators.frames import create_local_df
from stockwright.plans.ingest import PURCHASING_TABLES, ingest
from stockwright.sinks.store import Store
from stockwright.sources.erp import STAGES, CopiedErp, JdbcErp
from stockwright.sources.tables import read_table, read_tables
from tests.support import fingerprint, collect_sorted_rows


@pytest.fixture(scope="module")
def copies(spark, data_dir, tmp_path_factory) -> Store:
    """Return a store with the live company's sample data in the ERP's native table layout."""
    erp_store = Store(spark, str(tmp_path_factory.mktemp("erp")))
    headers_df, lines_df, items_df = read_tables(spark, data_dir, *PURCHASING_TABLES)
    tables = {
        "item": items_df.withColumnRenamed("item_no", "no"),
        "item_vendor": explode_catalog_entries(items_df),
    }
    for stage in STAGES:
        tables[f"{stage}_header"], tables[f"{stage}_line"] = (
            df.filter(df.stage == stage) for df in (headers_df, lines_df)
        )
    for name, table_df in tables.items():
        company_df = table_df.filter("company = 'MAIN'").drop(
            "company", "stage", "vendor_catalog"
        )
        erp_store.write(
            f"MAIN${name}",
            company_df.toDF(
                *(column.replace("_", " ").title() for column in company_df.columns)
            ),
        )
    return erp_store


def test_ingest_round_trips_purchasing_tables(spark, data_dir, copies, tmp_path):
    (tmp_path / "layout.json").write_text(
        json.dumps({"captions": {"item": {"item_no": "No_"}}})
    )
    original_mtimes = fingerprint(copies.root)
    options = [
        "--layout",
        str(tmp_path / "layout.json"),
        "--companies",
        "MAIN",
        "--tables",
        *PURCHASING_TABLES,
    ]
    assert cli.main(["ingest", str(copies.root), str(tmp_path), *options]) == 0

    assert fingerprint(copies.root) == original_mtimes
    for name in PURCHASING_TABLES:
        expected_df = read_table(spark, data_dir, name).filter("company = 'MAIN'")
        actual_df = read_table(spark, tmp_path, name)
        if name == "item_master":
            normalized_catalog = (
                "sort_array(array_compact(coalesce(vendor_catalog, array())))"
            )
            expected_df = expected_df.selectExpr(
                "* EXCEPT (vendor_catalog)", normalized_catalog
            )
        assert (
            expected_df.count() == actual_df.count() > 0
            and expected_df.exceptAll(actual_df).isEmpty()
        )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("receipt_header", "version_no"),
        ("return_line", "quantity"),
        ("item_vendor", "last_direct_cost"),
    ],
)
def test_missing_column_raises_unless_constant_is_configured(
    spark, copies, store, table, column
):
    captions = {"item": {"item_no": "No_"}, table: {column: "Absent"}}
    with pytest.raises(
        ValueError, match=rf"MAIN\${table} lacks the required columns \['{column}'\]"
    ):
        ingest(CopiedErp(spark, str(copies.root), captions=captions), store, ["MAIN"])
    assert not store.root.exists()
    source = CopiedErp(
        spark, str(copies.root), captions=captions, constants={table: {column: 0}}
    )
    assert all(source.table(name, ["MAIN"]).columns for name in PURCHASING_TABLES)


def test_jdbc_ledger_reads_are_range_partitioned_per_company(spark):
    load_calls = []

    class RecordingJdbcErp(JdbcErp):
        def load(self, **options):
            load_calls.append(options)
            if "query" in options:
                return create_local_df(spark, [(5, 900)], "low BIGINT, high BIGINT")
            schema = "`Entry No_` INT, `No_` STRING, `Posting Date` DATE, Qty INT"
            return create_local_df(spark, [(5, "A", None, 2)], schema)

    with pytest.raises(ValueError, match=r"\['item_no', 'quantity'\]"):
        RecordingJdbcErp(spark, {}).table("item_ledger", ["MAIN"])
    captions = {"item_ledger": {"item_no": "No_", "quantity": "Qty"}}
    source = RecordingJdbcErp(
        spark,
        {},
        captions=captions,
        table_names={"item_ledger": "Entries"},
        connections=4,
    )
    ledger_df = source.table("item_ledger", ["MAIN", "ALDER"])
    assert collect_sorted_rows(ledger_df, "company item_no quantity order_no") == [
        ("ALDER", "A", 2, None),
        ("MAIN", "A", 2, None),
    ]
    assert load_calls[-1] == {
        "dbtable": "[ALDER$Entries]",
        "partitionColumn": "Entry No_",
        "lowerBound": "5",
        "upperBound": "900",
        "numPartitions": "4",
    }


def test_string_key_partitions_are_balanced_and_cover_each_row_once(spark):
    edge_case_key = "if(n > 0, 'O' || chr(39) || (n // 3), NULL)"
    subquery = f'(SELECT {edge_case_key} AS "Document No_" FROM range(400) AS t (n))'
    row_counts = []

    class FakeJdbcErp(JdbcErp):
        def load(self, predicates=(), **options):
            if "query" in options:
                return create_local_df(
                    spark,
                    duckdb.sql(options["query"]).fetchall(),
                    "tile INT, low STRING",
                )
            for predicate in predicates:
                row_counts.append(
                    len(duckdb.sql(f"FROM {subquery} WHERE {predicate}").fetchall())
                )
            return create_local_df(
                spark,
                [],
                "`Document No_` STRING, DocumentType INT, Occurrence INT, VersionNo INT",
            )

    FakeJdbcErp(spark, {}, table_pattern=subquery, connections=4).table(
        "purchase_headers", ["MAIN"]
    )
    assert (
        len(row_counts) == 4 * len(STAGES)
        and sum(row_counts) == 400 * len(STAGES)
        and max(row_counts) < 105
    )
