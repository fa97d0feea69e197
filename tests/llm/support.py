"""Helpers for building small synthetic test corpora."""

from collections import Counter
from random import Random

import duckdb
import pyarrow.parquet as pq

from stockwright.operators.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """id row_hash original text_hash node component bucket count first start end spans found
    marks host path chance keep secrets pieces item n_words weight a.b""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no 5-grams."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[f"x{seed}"], [], [words[pos], f"y{seed}"]])
    return " ".join(words)


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA, partitions: int = 3):
    return create_local_df(spark, rows, schema).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def read_sample_rows(data_dir, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(data_dir, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(statement).fetchall()
