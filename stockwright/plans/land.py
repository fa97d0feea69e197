"""Land external files in the input tables read by batch and streaming jobs.

Only new data is appended, as new Parquet files, so streaming readers see each record once and
landing the same folder again is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.frames import project
from stockwright.sinks.store import Store
from stockwright.sources.landing import Landing
from stockwright.sources.tables import SCHEMAS


def land_exports(landing: Landing, feeds: Sequence[str], store: Store) -> int:
    """Append the latest export per company and feed to ``export_rows``; return the new file count."""
    new_exports = landing.candidates(feeds, newest=1)
    landed_count = 0
    if store.has("export_rows"):
        landed_files = store.read(
            "export_rows", "folder STRING, file_name STRING"
        ).distinct()
        new_exports = new_exports.join(landed_files, landed_files.columns, "left_anti")
    for batch in filter(None, landing.batches(new_exports)):
        batch_df = project(
            landing.records(batch), "file_name, folder, row_no, header, record"
        )
        store.append("export_rows", batch_df)
        landed_count += len(batch)
    return landed_count


def land_pages(folder: str, store: Store) -> None:
    """Append saved API responses to ``api_pages``.

    Expects ``source_system=S/pull_date=D/endpoint=E/<page id>.<status>.json`` under ``folder``.
    Spark skips empty files, so a failed request must be saved with a non-empty body to be recorded.
    """
    pages = _read_page_files(store.spark, folder)
    if store.has("api_pages"):
        pages = pages.join(
            store.read("api_pages", SCHEMAS["api_pages"]), "page_id", "left_anti"
        )
    store.append("api_pages", pages)


def _read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(
        "body STRING, source_system STRING, pull_date DATE, endpoint STRING"
    )
    return project(
        reader.text(str(folder), wholetext=True, pathGlobFilter="*.*.json"),
        """bigint(split_part(_metadata.file_name, '.', 1)) AS page_id, source_system, pull_date,
        endpoint, CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS fetched_at,
        int(split_part(_metadata.file_name, '.', 2)) AS http_status, body""",
    )
