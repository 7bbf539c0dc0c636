"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.session import run_dir


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns named ``own_0``, ``own_1`` and so on, and those names by the former ones.

    Steps that add columns can then neither hide one of the caller's nor trip over a dot in its name.
    """
    names = {name: f"own_{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    Later steps start from files that survive lost executors, and don't
    compute the rows again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
