"""Writing the clean tables and their quarantines as Parquet."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sensorframe.operators import cleaning
from sensorframe.plans.inputs import Inputs


def write_clean_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write clean readings, clean log, keyed log and both quarantines under ``out_dir``.

    Each table replaces earlier output of the same name. Returns the paths.
    """
    inputs = Inputs(spark, data_dir)
    tables = {
        "clean_readings": inputs.clean_readings,
        "readings_rejects": cleaning.readings_rejects(inputs.raw_readings),
        "clean_instrument_log": inputs.clean_log,
        "instrument_log_rejects": cleaning.instrument_log_rejects(inputs.raw_log),
        "clean_instrument_keyed": inputs.keyed_log,
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths
