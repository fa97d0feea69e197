"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.frames import collect_if_small, create_local_df
from stockwright.sinks.store import Store


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockwright-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_store(spark: SparkSession, prefix: str) -> Store:
    """Create an empty store at a path from :func:`new_scratch_dir`."""
    return Store(spark, new_scratch_dir(spark, prefix))


def resolve_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Return the store at ``output_dir``, or a new scratch store if no directory is given."""
    return (
        Store(spark, output_dir)
        if output_dir
        else create_scratch_store(spark, "output")
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, local_rows: int = 1000) -> DataFrame:
    """Inline a narrow DataFrame into the plan, or checkpoint it if it exceeds ``local_rows`` rows."""
    collected_rows = collect_if_small(df, local_rows)
    if collected_rows is None:
        return checkpoint(df)
    return create_local_df(
        df.sparkSession, collected_rows, df.schema.toNullable().toDDL()
    )
