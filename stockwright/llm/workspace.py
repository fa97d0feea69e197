"""Materialize an operator's intermediate tables in the cluster's shared storage.

Writing a table truncates its lineage and lets it survive executor loss. A run's intermediate tables and
shuffle files are deleted once it has written its result, so disk usage does not accumulate across steps.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.sinks.files import SharedPath
from stockwright.sinks.scratch import new_scratch_dir

MAX_BROADCAST_KEYS = 500_000

# Session config overrides applied while a table is materialized and reverted afterwards.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Workspace:
    def __init__(
        self,
        results_dir: SharedPath,
        steps_dir: SharedPath,
        settings: Mapping[str, str] | None = None,
    ):
        self._results = results_dir
        self._steps = steps_dir
        self._numbers = count()
        self._settings = {**_STEP_SETTINGS, **(settings or {})}

    def step(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table that is readable until the workspace closes."""
        return _materialize(df, self._steps / str(next(self._numbers)), self._settings)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a result table that persists after the workspace closes."""
        return _materialize(
            df, self._results / str(next(self._numbers)), self._settings
        )


@contextmanager
def workspace(
    spark: SparkSession, purpose: str, settings: Mapping[str, str] | None = None
) -> Iterator[Workspace]:
    """A new folder under ``spark.checkpoint.dir`` for one run of an operator.

    The session has the further ``settings`` only while one of its tables is computed.
    """
    run_dir = SharedPath(spark, new_scratch_dir(spark, purpose))
    with run_dir.staging_area() as steps_dir:
        yield Workspace(run_dir, steps_dir, settings)


def _materialize(
    df: DataFrame, path: SharedPath, settings: Mapping[str, str]
) -> DataFrame:
    spark = df.sparkSession
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for setting in settings.items():
            spark.conf.set(*setting)
        df.write.option("parquet.block.size", 16 << 20).parquet(
            str(path), compression="zstd"
        )
    finally:
        for setting in original_settings.items():
            spark.conf.set(*setting)
    return spark.read.schema(df.schema).parquet(str(path))


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Return the rows of ``df`` that match ``keys``, or the unmatched rows with ``how="left_anti"``.

    ``keys`` must be a materialized table of integers, so its row count determines its size. Up to
    ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the texts; more use a shuffle join.
    """
    can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    return df.join(
        F.broadcast(keys) if can_broadcast else keys, keys.columns, how
    ).select(df.columns)
