"""Data profiling for a store: table summaries and ledger coverage per company."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from stockwright.config import COMPANIES
from stockwright.functions.sql import quote_identifier, literal
from stockwright.operators.frames import (
    create_local_df,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.session import run_concurrently
from stockwright.sinks.store import Store

_PROFILE_SCHEMA = """table_name STRING, row_count BIGINT, column_count INT, column_names STRING,
    first_column STRING, sample_value STRING"""


def profile_tables(store: Store, tables: Sequence[str] | None = None) -> DataFrame:
    """Return the row count, stored columns and a sample value for each table (default: all).

    Row counts come from the Parquet footers and the sample from the first file that has one, so
    this is cheap regardless of table size.
    """

    def profile_table(name: str) -> tuple:
        df = store.read(name)
        columns = df.columns
        sample = (
            df.selectExpr(f"string({quote_identifier(columns[0])})").dropna().first()
        )
        return (
            name,
            df.count(),
            len(columns),
            ",".join(columns),
            columns[0],
            sample and sample[0],
        )

    jobs = [partial(profile_table, name) for name in tables or store.tables()]
    return create_local_df(
        store.spark, run_concurrently(store.spark, jobs), _PROFILE_SCHEMA
    )


def profile_companies(
    ledgers: Mapping[str, DataFrame], live_company: str = COMPANIES.live
) -> DataFrame:
    """Return the row count, posting date range and highest entry number per ledger and company."""
    entries = union_by_name(
        project(
            ledger, f"{literal(name)} AS table_name, company, posting_date, entry_no"
        )
        for name, ledger in ledgers.items()
    )
    return aggregate_by(
        entries,
        ["table_name", "company", f"company != {literal(live_company)} AS is_legacy"],
        row_count="count(*)",
        first_posting_date="min(posting_date)",
        last_posting_date="max(posting_date)",
        last_entry_no="max(entry_no)",
    )
