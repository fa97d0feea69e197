"""Helpers for building small input tables and comparing results. All test data is synthetic."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from itertools import count
from os import environ
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.tables import SCHEMAS

AS_OF = date(2025, 6, 18)

_numbers = count(9_000_000_000)


@cache
def _read_schema(table: str) -> pa.Schema:
    return pq.read_schema(Path(environ["TEST_DATA_DIR"], "sf0.001", f"{table}.parquet"))


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    return (
        datetime.fromisoformat(str(value))
        if pa.types.is_timestamp(data_type)
        else value
    )


def to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to a table's schema. Dates and decimals may be strings; omitted columns are null."""
    schema = _read_schema(table)
    typed_rows = [
        {name: _coerce_value(v, schema.field(name).type) for name, v in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def append_file(folder: Path, table: str, rows: pa.Table | Iterable[dict]) -> None:
    """Atomically add a Parquet file to a table directory so streams never read a partial file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else to_arrow_table(table, rows)
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{next(_numbers)}.parquet")


def write_tables(
    folder: Path, base: Path | None = None, **rows_by_table: Iterable[dict]
) -> str:
    """Write all input tables, appending the given rows to a copy of ``base`` if provided."""
    for table in SCHEMAS:
        if base:
            append_file(folder, table, pq.read_table(base / f"{table}.parquet"))
        append_file(folder, table, rows_by_table.get(table, []))
    return str(folder)


def create_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), SCHEMAS[table])


def _make_entry(item_no: str, day: str, fields: dict) -> dict:
    defaults = {"entry_no": next(_numbers), "company": "MAIN", "location_code": "001"}
    return {
        **defaults,
        "item_no": item_no,
        "posting_date": day,
        "created_at": day,
        **fields,
    }


def make_ledger_entry(
    item_no: str, quantity, day: str = "2025-06-02", **fields
) -> dict:
    """Build an item ledger entry. The entry type defaults to sale."""
    return _make_entry(item_no, day, {"entry_type": 1, "quantity": quantity, **fields})


def make_value_entry(item_no: str, cost, day: str = "2025-06-02", **fields) -> dict:
    """Build a value entry. The entry type defaults to purchase."""
    return _make_entry(
        item_no, day, {"entry_type": 0, "cost_amount_actual": cost, **fields}
    )


def make_item_card(item_no: str, **fields) -> dict:
    return {"item_no": item_no, "company": "MAIN", "blocked": False, **fields}


def edit(kind: str, ref_no: str, timestamp: str = "2025-06-17", **fields) -> dict:
    return {
        "edit_id": next(_numbers),
        "kind": kind,
        "ref_no": ref_no,
        "updated_at": timestamp,
        **fields,
    }


def page(
    endpoint: str, payload, source: str = "MAIN", day: str = "2025-06-18", **fields
) -> dict:
    """Build an API page from a list of records or a raw response body."""
    return {
        "page_id": next(_numbers),
        "source_system": source,
        "pull_date": day,
        "endpoint": endpoint,
        "fetched_at": day,
        "http_status": 200,
        "body": (
            json.dumps({"value": payload}) if isinstance(payload, list) else payload
        ),
        **fields,
    }


def make_sales_line(document_no: str, **fields) -> dict:
    defaults = {
        "Document_Type": "Order",
        "Line_No": 1,
        "No": "A",
        "Location_Code": "001",
    }
    measures = {"Quantity": 2, "Outstanding_Quantity": 2, "Line_Amount": 10}
    return {**defaults, **measures, "Document_No": document_no, **fields}


def export(
    file_name: str, header: str, *records: str, folder: str = "sql"
) -> list[dict]:
    """Build the landing table rows for a CSV file."""
    file_metadata = {"file_name": file_name, "folder": folder, "header": header}
    return [
        {**file_metadata, "row_no": next(_numbers), "record": record}
        for record in records
    ]


def collect_sorted_rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the selected columns (all by default) as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.selectExpr(*columns.split()).collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        return value is not None, (
            float(f"{value:.6e}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table)
    return connection.sql(query)


def assert_equals_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    expected = run_sql(data_dir, query)
    duckdb_types = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
    assert [
        (name, duckdb_types.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == list(zip(expected.columns, map(str, expected.types)))
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fingerprint(folder) -> dict:
    """Map each file under a directory to its modification time, for detecting rewrites."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(str(folder)).rglob("*")
        if file.is_file()
    }
