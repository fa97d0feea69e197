"""Ingest the ERP's source tables into the unified tables used by all downstream jobs."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from stockwright.extracts.masters import explode_catalog_entries
from stockwright.operators.frames import (
    create_local_df,
    project,
    union_by_name,
    aggregate_by,
)
from stockwright.session import run_concurrently
from stockwright.sinks.store import Store
from stockwright.sources.erp import CATALOG_TABLE, ERP_TABLES, ErpSource
from stockwright.sources.tables import PURCHASE_DOCUMENTS, SCHEMAS

PURCHASING_TABLES = (*PURCHASE_DOCUMENTS, "item_master")


def ingest(
    source: ErpSource,
    target: Store,
    companies: Sequence[str],
    tables: Sequence[str] = PURCHASING_TABLES,
) -> None:
    """Overwrite the given tables in ``target``. Fails before any write if a column is missing."""
    source_dfs = run_concurrently(
        source.spark, [partial(source.table, name, companies) for name in tables]
    )
    run_concurrently(
        source.spark,
        [partial(target.write, *table) for table in zip(tables, source_dfs)],
    )


def compute_purchasing_totals(target: Store, companies: Sequence[str]) -> DataFrame:
    """Compute totals per company and source table for reconciliation with the ERP.

    Returns the row count, the count of distinct document or item numbers, and a control total.
    """
    headers, lines, items = (
        target.read(name, SCHEMAS[name]) for name in PURCHASING_TABLES
    )
    source_dfs = [
        project(
            headers,
            "company, stage || '_header' AS source_table, document_no AS number",
        ),
        project(
            lines,
            "company, stage || '_line' AS source_table, document_no AS number, quantity AS value",
        ),
        project(
            items,
            "company, 'item' AS source_table, item_no AS number, unit_cost AS value",
        ),
        project(
            explode_catalog_entries(items),
            f"company, '{CATALOG_TABLE}' AS source_table, item_no AS number, last_direct_cost AS value",
        ),
    ]
    keys = ["company", "source_table"]
    totals = aggregate_by(
        union_by_name(source_dfs),
        keys,
        n="count(*)",
        numbers="count(DISTINCT number)",
        total="sum(value)",
    )
    source_tables = [
        *(table for name in PURCHASING_TABLES for table in ERP_TABLES[name]),
        CATALOG_TABLE,
    ]
    expected_keys = create_local_df(
        target.spark,
        product(companies, source_tables),
        "company STRING, source_table STRING",
    )
    return project(
        expected_keys.join(totals, keys, "left"),
        """company, source_table, coalesce(n, 0) AS row_count, coalesce(numbers, 0) AS distinct_numbers,
        CAST(if(endswith(source_table, '_header'), NULL, coalesce(total, 0)) AS DECIMAL(27, 4))
            AS control_total""",
    )
