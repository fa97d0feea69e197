"""Incrementally replicate the item ledger using a saved cursor per company.

Entry numbers increase monotonically, so they identify new entries even when back-dated. Each pull
is partitioned by its starting cursor, and the cursor advances only after the write. An interrupted
pull restarts from the same cursor and overwrites its own partition.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from stockwright.config import LEDGER_YEARS
from stockwright.functions.sql import literal, is_in
from stockwright.operators.frames import create_local_df, aggregate_by
from stockwright.operators.joins import MAX_PUSHED_KEYS, lookup_join
from stockwright.sinks.scratch import materialize
from stockwright.sinks.store import Store
from stockwright.sources.column_names import require_columns

log = logging.getLogger(__name__)

LEDGER_TABLE = "item_ledger"
CURSOR_TABLE = "ledger_cursors"
_CURSOR_SCHEMA = "company STRING, entry_no BIGINT"


def get_max_entry_numbers(entries: DataFrame) -> DataFrame:
    """Return the maximum entry number for each company."""
    return aggregate_by(entries, ["company"], entry_no="max(entry_no)")


def read_cursors(store: Store) -> DataFrame:
    """Return the last pulled entry number for each company."""
    if not store.has(CURSOR_TABLE):
        return create_local_df(store.spark, [], _CURSOR_SCHEMA)
    return materialize(get_max_entry_numbers(store.read(CURSOR_TABLE, _CURSOR_SCHEMA)))


def save_cursors(store: Store, cursors: DataFrame) -> None:
    """Save new cursors. The table is append-only, so a failed write cannot lose earlier cursors."""
    store.append(CURSOR_TABLE, cursors.repartition(1))


def _with_cursor(df: DataFrame, cursors: DataFrame, cursor_column: str) -> DataFrame:
    return lookup_join(df, cursors.toDF("company", cursor_column), ["company"]).fillna(
        0, [cursor_column]
    )


def pull_new_entries(
    item_ledger: DataFrame, store: Store, as_of: date, years: int = LEDGER_YEARS
) -> DataFrame:
    """Write the entries after each company's cursor and return them with the old and new cursors."""
    require_columns(["company", "entry_no", "posting_date"], item_ledger.columns)
    old_cursors = read_cursors(store)
    # Push down the highest cursors as predicates so the source can skip previously pulled entries.
    top_cursors = dict(
        old_cursors.orderBy("entry_no", ascending=False).take(MAX_PUSHED_KEYS)
    )
    predicates = [
        f"company = {literal(name)} AND entry_no > {cursor}"
        for name, cursor in top_cursors.items()
    ]
    predicates.append(f"NOT {is_in('company', top_cursors)}")
    start_date = as_of - timedelta(days=365 * years)
    recent = item_ledger.filter(
        f"posting_date >= {literal(start_date)} AND ({' OR '.join(predicates)})"
    )
    entries = _with_cursor(recent, old_cursors, "old_cursor").filter(
        "entry_no > old_cursor"
    )

    stored = store.replace_partitions(LEDGER_TABLE, entries, "company", "old_cursor")
    appended = (
        _with_cursor(stored, old_cursors, "cursor")
        .filter("old_cursor = cursor")
        .drop("cursor")
    )
    new_cursors = materialize(get_max_entry_numbers(appended))
    save_cursors(store, new_cursors)
    log.info("Moved the ledger cursors of %d companies", new_cursors.count())
    return _with_cursor(appended, new_cursors, "new_cursor")
