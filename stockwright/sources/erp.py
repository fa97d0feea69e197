"""ERP data sources: a Parquet replica or the ERP's native tables.

The ERP has one table per company, and per purchase stage or card type. These are read over JDBC or
from Parquet copies and unioned into the canonical tables that all jobs use.

Columns missing from a source are read as null. A missing key, quantity or cost column would silently
empty or zero every export, so it raises an error instead.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.functions.sql import quote_identifier, literal, is_in
from stockwright.operators.frames import with_columns, union_by_name, aggregate_by
from stockwright.sinks.store import Store
from stockwright.sources.column_names import normalize_name, require_columns
from stockwright.sources.tables import SCHEMAS, read_table

STAGES = ("open", "archive", "receipt", "return")
CATALOG_TABLE = "item_vendor"

# The ERP source tables for each canonical table, with their discriminator column values.
ERP_TABLES = {
    "purchase_headers": {f"{stage}_header": {"stage": stage} for stage in STAGES},
    "purchase_lines": {f"{stage}_line": {"stage": stage} for stage in STAGES},
    "address_cards": {
        kind: {"kind": kind} for kind in ("customer", "vendor", "location")
    },
    "item_master": {"item": {}},
    **{
        name: {name: {}}
        for name in ("item_ledger", "value_entries", "vendor_ledger", "shipment_lines")
    },
}

_DOCUMENT_KEY = ("document_no", "stage", "document_type", "occurrence", "version_no")
# The first column of each is indexed and is used to range-partition parallel JDBC reads.
REQUIRED_COLUMNS = {
    "item_ledger": ("entry_no", "item_no", "posting_date", "quantity"),
    "value_entries": ("entry_no", "item_no", "posting_date", "cost_amount_actual"),
    "vendor_ledger": ("entry_no", "posting_date", "amount"),
    "item_master": ("item_no", "blocked", "unit_cost"),
    CATALOG_TABLE: ("item_no", "vendor_no", "last_direct_cost"),
    "address_cards": ("code", "kind", "blocked"),
    "purchase_headers": _DOCUMENT_KEY,
    "purchase_lines": (*_DOCUMENT_KEY, "line_no", "quantity", "direct_unit_cost"),
    "shipment_lines": ("shipment_no", "line_no", "posting_date", "quantity"),
}
_REQUIRED_OPEN_LINE_COLUMNS = (
    "quantity_received",
    "quantity_invoiced",
    "outstanding_quantity",
)


class ErpSource(Protocol):
    spark: SparkSession

    def table(self, name: str, companies: Sequence[str]) -> DataFrame:
        """Return the rows for the given companies, in the table's declared schema."""


@dataclass(frozen=True)
class ParquetErp:
    """A Parquet replica in which each table contains all companies."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str, companies: Sequence[str]) -> DataFrame:
        source_columns = Store(self.spark, self.data_dir).read(name).columns
        require_columns(["company", *REQUIRED_COLUMNS[name]], source_columns)
        return read_table(self.spark, self.data_dir, name).filter(
            is_in("company", companies)
        )


@dataclass(frozen=True, kw_only=True)
class PerCompanyErp(ABC):
    """Base reader for the ERP's per-company tables: those in ``ERP_TABLES``, plus ``item_vendor``.

    ``table_names`` overrides their names in the ERP, and ``table_pattern`` adds the company.
    Column matching ignores case and punctuation, so ``Entry No_`` matches ``entry_no``. Per table,
    ``captions`` maps columns whose names differ beyond that, and ``constants`` supplies values for
    columns the ERP lacks, such as a receipt's ``version_no``.
    """

    table_pattern: str = "{company}${table}"
    table_names: Mapping[str, str] = field(default_factory=dict)
    captions: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    constants: Mapping[str, Mapping[str, object]] = field(default_factory=dict)

    def table(self, name: str, companies: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        df = union_by_name(
            self._fetch(
                source_name,
                {"company": company, **tags},
                schema,
                REQUIRED_COLUMNS[name],
            )
            for company in companies
            for source_name, tags in ERP_TABLES[name].items()
        )
        return self._with_catalog(df, companies) if name == "item_master" else df

    def _with_catalog(self, items: DataFrame, companies: Sequence[str]) -> DataFrame:
        join_keys = ["company", "item_no"]
        offer_type = items.schema["vendor_catalog"].dataType.elementType
        schema = StructType([*items.select(*join_keys).schema, *offer_type])
        offers = union_by_name(
            self._fetch(
                CATALOG_TABLE,
                {"company": company},
                schema,
                REQUIRED_COLUMNS[CATALOG_TABLE],
            )
            for company in companies
        )
        catalogs = aggregate_by(
            offers,
            join_keys,
            offers=f"sort_array(collect_list(struct({', '.join(offer_type.names)})))",
        )
        enriched = with_columns(
            items.join(catalogs, join_keys, "left"),
            vendor_catalog="coalesce(offers, array())",
        )
        return enriched.select(items.columns)

    def _fetch(
        self, source_name: str, tags: dict, schema: StructType, required: Sequence[str]
    ) -> DataFrame:
        table = self.table_pattern.format(
            company=tags["company"],
            table=self.table_names.get(source_name, source_name),
        )
        source_df = self._open(table)
        source_columns = {
            normalize_name(column): column for column in source_df.columns
        }
        lookup_keys = {
            c: normalize_name(self.captions.get(source_name, {}).get(c, c))
            for c in schema.names
        }
        column_map = {
            column: source_columns[key]
            for column, key in lookup_keys.items()
            if key in source_columns
        }
        exprs = {
            column: quote_identifier(caption) for column, caption in column_map.items()
        }
        exprs |= {
            column: literal(value)
            for column, value in {**self.constants.get(source_name, {}), **tags}.items()
        }
        required = [
            *required,
            *(_REQUIRED_OPEN_LINE_COLUMNS if source_name == "open_line" else ()),
        ]
        if missing := [column for column in required if column not in exprs]:
            raise ValueError(
                f"{table} lacks the required columns {missing}; it has {source_df.columns}"
            )
        partitioned_df = self._split(table, source_df, column_map[required[0]])
        return partitioned_df.selectExpr(
            *(f"{expr} AS {column}" for column, expr in exprs.items())
        ).to(schema)

    @abstractmethod
    def _open(self, table: str) -> DataFrame:
        """Read a table with its original ERP column names."""

    def _split(self, table: str, df: DataFrame, partition_column: str) -> DataFrame:
        """Return the same rows, partitioned for parallel reads."""
        return df


@dataclass(frozen=True)
class CopiedErp(PerCompanyErp):
    """The ERP's native tables, copied to same-named Parquet tables in one folder."""

    spark: SparkSession
    folder: str

    def _open(self, table: str) -> DataFrame:
        return Store(self.spark, self.folder).read(table)


@dataclass(frozen=True)
class JdbcErp(PerCompanyErp):
    """The ERP database. ``options`` are passed to Spark's JDBC reader, which pushes down filters."""

    spark: SparkSession
    options: Mapping[str, str]
    table_pattern: str = field(default="[{company}${table}]", kw_only=True)
    connections: int = 16

    def load(self, predicates: Sequence[str] = (), **options: str) -> DataFrame:
        jdbc_options = {"fetchsize": "20000", **self.options, **options}
        if not predicates:
            return self.spark.read.load(format="jdbc", **jdbc_options)
        url = jdbc_options.pop("url")
        table = jdbc_options.pop("dbtable")
        return self.spark.read.jdbc(
            url, table, predicates=list(predicates), properties=jdbc_options
        )

    def _open(self, table: str) -> DataFrame:
        return self.load(dbtable=table)

    def _split(self, table: str, df: DataFrame, partition_column: str) -> DataFrame:
        is_text = dict(df.dtypes)[partition_column] == "string"
        ranges = (
            self._text_ranges(table, partition_column)
            if is_text
            else self._number_ranges(table, partition_column)
        )
        return self.load(dbtable=table, **ranges)

    def _number_ranges(self, table: str, column: str) -> dict:
        bounds_query = (
            f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {table}'
        )
        low, high = self.load(query=bounds_query).first()
        if low is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": str(low),
            "upperBound": str(high),
            "numPartitions": str(self.connections),
        }

    def _text_ranges(self, table: str, column: str) -> dict:
        """Compute partition ranges in the database, so they are balanced and follow its collation."""
        key = f'"{column}"'
        ntile_query = f"SELECT {key}, NTILE({self.connections}) OVER (ORDER BY {key}) AS tile FROM {table}"
        bounds_df = self.load(
            query=f"SELECT tile, MIN({key}) AS low FROM ({ntile_query}) AS tiles GROUP BY tile"
        )
        bounds = [
            "N'" + low.replace("'", "''") + "'"
            for _, low in sorted(bounds_df.dropna().collect())[1:]
        ]
        if not bounds:
            return {}
        inner_ranges = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        )
        return {
            "predicates": [
                f"{key} < {bounds[0]} OR {key} IS NULL",
                *inner_ranges,
                f"{key} >= {bounds[-1]}",
            ]
        }
