"""Streaming aggregations over the ledgers: stock balances and monthly vendor spend.

Entries are partially aggregated in each task before being merged into Spark's state store. Only
the totals updated by a batch are written to the output table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockwright.extracts.ledgers import balances
from stockwright.functions import erp
from stockwright.functions.dates import format_year_month, month_index
from stockwright.functions.sql import total
from stockwright.operators.frames import with_columns, project, aggregate_by
from stockwright.sinks.store import Store
from stockwright.streaming.runner import read_result, start


@dataclass(frozen=True)
class TotalsTable:
    """A Parquet table of the latest totals per key, upserted each batch and filtered by ``keep``.

    Keys are hash-bucketed to avoid skew by company, item or year, and each batch rewrites only the
    buckets containing updated keys. As with the state store, the bucket count is fixed to the number
    of shuffle partitions on the first run. It is persisted alongside the table.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    keep: str = "true"

    def _buckets(self, store: Store) -> int:
        metadata_dir = store.root / "_buckets" / self.name
        if not (metadata_dir.exists() and metadata_dir.names()):
            (
                metadata_dir / store.spark.conf.get("spark.sql.shuffle.partitions")
            ).create()
        return int(*metadata_dir.names())

    def follow(
        self, totals: DataFrame, store: Store, every: str | None
    ) -> StreamingQuery:
        bucket_expr = (
            f"int(pmod(xxhash64({', '.join(self.keys)}), {self._buckets(store)}))"
        )
        return start(
            self.name,
            with_columns(totals, bucket=bucket_expr),
            store,
            self.write,
            every,
            cached=True,
        )

    def write(self, store: Store, updated_totals: DataFrame, batch_id: int) -> None:
        store.upsert(self.name, updated_totals, self.keys, [], "bucket", self.keep)

    def read(self, store: Store) -> DataFrame:
        return read_result(store, self.name, self.schema)


BALANCES = TotalsTable(
    "stock_balances",
    """company STRING, item_no STRING, location_code STRING, qty_on_hand DECIMAL(25, 2),
    entry_count BIGINT, last_posting_date DATE""",
    keys=("company", "item_no", "location_code"),
    keep="qty_on_hand != 0",
)
SPEND = TotalsTable(
    "vendor_spend",
    """vendor_no STRING, year_month STRING, spend DECIMAL(25, 2), entry_count BIGINT,
    late_spend DECIMAL(25, 2), late_count BIGINT""",
    keys=("vendor_no", "year_month"),
)


def watch_stock(
    item_ledger: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start the stock balance stream. Zero balances are deleted from the table but remain in state."""
    return BALANCES.follow(balances(item_ledger), store, every)


def aggregate_monthly_spend(value_entries: DataFrame) -> DataFrame:
    """Aggregate spend by vendor and posting month, with a subtotal for entries created after month end."""
    is_late = f"{month_index('created_at')} > {month_index('posting_date')}"
    monthly_spend = aggregate_by(
        value_entries.filter(f"{erp.IS_PURCHASE} AND source_no != ''"),
        ["source_no AS vendor_no", f"{month_index('posting_date')} AS month"],
        spend=total("cost_amount_actual"),
        entry_count="count(*)",
        late_spend=total("cost_amount_actual", where=is_late),
        late_count=f"count_if({is_late})",
    )
    return project(
        monthly_spend,
        f"vendor_no, {format_year_month('month')} AS year_month, * EXCEPT (vendor_no, month)",
    )


def watch_spend(
    value_entries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start the monthly vendor spend stream, restating closed months for back-dated postings."""
    return SPEND.follow(aggregate_monthly_spend(value_entries), store, every)
