"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.session import run_dir

BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Have Spark send rows to Python in batches of about BATCH_BYTES, unless the
    session has a limit of its own.

    By default only rows are counted, so that long texts make batches of any
    size, which the executor and its Python worker hold several times over.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Cuts the lineage with files every executor can reach, so that a lost
    executor repeats only the tasks that read them.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_apart(docs: DataFrame, reads: list[str | Column]) -> DataFrame:
    """The columns ``reads``, and all columns under names that no operator
    uses. :func:`restored` gives them back, whatever came to stand beside them."""
    own = [F.col(f"`{c}`").alias(f"_column_{k}") for k, c in enumerate(docs.columns)]
    return docs.select(*reads, *own)


def restored(df: DataFrame, columns: list[str], changed: dict[str, Column] | None = None) -> DataFrame:
    """The columns that :func:`set_apart` put away, under their old names and
    with the values of ``changed`` where it names them."""
    changed = changed or {}
    return df.select(*[changed.get(c, F.col(f"_column_{k}")).alias(c) for k, c in enumerate(columns)])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
