"""Insert-only tables keyed by record identity, stored as Parquet by delivery and month.

A table is a folder of ``delivery=<n>`` partitions. Merging delivery ``n``
inserts the rows whose key the table does not hold yet (the smallest order
value wins inside the delivery) and never rewrites an existing key. A marker
file in its partition commits a delivery; a committed one is skipped, so
repeating a merge, a backlog or - after a restart - a streaming micro-batch
changes nothing. Readers see the union of all committed partitions.

Rows with a time (``ts`` or ``hour_ts``) are parted by its month too. Equal keys
have equal times, so a merge only reads the months that it brings rows for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DELIVERY = "delivery"
MONTH = "month"
TIMES = ("ts", "hour_ts")
COMMITTED = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _deliveries(spark: SparkSession, table: str) -> dict[int, bool]:
    """Every delivery with a partition, and whether it is committed."""
    fs, root = _fs_path(spark, table)
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{DELIVERY}="):
            found[int(name.split("=", 1)[1])] = bool(fs.exists(status.getPath().suffix(f"/{COMMITTED}")))
    return found


def committed_deliveries(spark: SparkSession, table: str) -> set[int]:
    """Delivery ids whose partition was written completely."""
    return {n for n, done in _deliveries(spark, table).items() if done}


def commit(spark: SparkSession, table: str, deliveries: list[int]) -> None:
    """Mark deliveries as merged, those without new rows too."""
    for n in deliveries:
        fs, marker = _fs_path(spark, f"{table}/{DELIVERY}={n}/{COMMITTED}")
        fs.create(marker, True).close()


def month_of(df: DataFrame) -> Column | None:
    """The month that a row is stored under, such as 202301; None for rows without a time."""
    time = next((c for c in TIMES if c in df.columns), None)
    return None if time is None else (F.year(time) * 100 + F.month(time)).cast("int")


def months_in(df: DataFrame) -> list[int] | None:
    """The months that ``df`` has rows for, as many as the calendar has; None for rows without a time."""
    month = month_of(df)
    return None if month is None else [r[0] for r in df.select(month.alias("m")).distinct().collect()]


def read_table(spark: SparkSession, table: str, months: list[int] | None = None) -> DataFrame | None:
    """The table's committed rows with their ``delivery`` column, or None before the first merge.

    ``months`` limits what is read to some months.
    """
    found = _deliveries(spark, table)
    if not any(found.values()):
        return None
    rows = spark.read.parquet(table)
    torn = [n for n, done in found.items() if not done]
    rows = rows.where(~F.col(DELIVERY).isin(torn)) if torn else rows
    if MONTH in rows.columns:
        rows = (rows if months is None else rows.where(F.col(MONTH).isin(months))).drop(MONTH)
    return rows


def first_per_key(df: DataFrame, keys: list[str], order: str, identical_copies: bool = False) -> DataFrame:
    """One row per key: the one with the smallest ``order``.

    With ``identical_copies`` (rows sharing a key are exact copies, as for a
    record identity) a full-row hash deduplication suffices. Otherwise
    fixed-width columns are picked with ``min_by`` (a hash aggregate) and
    other columns with ``min(struct(...))``, which Spark sorts.
    """
    if identical_copies:
        return df.dropDuplicates()
    rest = [c for c in df.columns if c not in keys and c != order]
    if order not in keys and all(_fixed_width(df.schema[c].dataType) for c in rest):
        # Fixed-width buffers: Spark hash-aggregates min / min_by map-side.
        picked = df.groupBy(*keys).agg(F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in rest])
        return picked.select(*df.columns)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min(F.struct(order, *[c for c in rest if c != order])).alias("r"))
    return picked.select(*keys, *[F.col(f"r.{c}").alias(c) for c in rest]).select(*df.columns)


def merge_delivery(spark: SparkSession, table: str, delivery: DataFrame, keys: list[str], delivery_id: int,
                   order: str = "record_id", finish=None, identical_copies: bool = False) -> bool:
    """Insert the delivery's new keys as partition ``delivery_id``; return False if it was already merged.

    ``finish`` (optional) adds derived columns to the inserted rows before
    they are written, so the merge itself only carries the columns it needs.
    """
    if delivery_id in committed_deliveries(spark, table):
        return False
    new = first_per_key(delivery, keys, order, identical_copies)
    existing = _held(spark, table, new)
    if existing is not None:
        held = existing.where(F.col(DELIVERY) != delivery_id).select(*keys)
        new = new.join(held, keys, "left_anti")
    write_partition(finish(new) if finish else new, table, delivery_id)
    return True


def _fixed_width(dtype) -> bool:
    from pyspark.sql import types as T

    return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
                              T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType))


def _held(spark: SparkSession, table: str, new: DataFrame) -> DataFrame | None:
    """The table's rows of the months that ``new`` has rows for; None before the first merge."""
    if not committed_deliveries(spark, table):
        return None
    return read_table(spark, table, months_in(new))


def _write(df: DataFrame, path: str, mode: str, levels: list[str]) -> None:
    """Write without marking the result complete, parted by ``levels`` and the month.

    REBALANCE gathers the rows of a partition, and lets adaptive execution put
    small ones into one file and split a large one over several tasks.
    """
    month = month_of(df)
    if month is not None:
        df, levels = df.withColumn(MONTH, month), [*levels, MONTH]
    writer = (df.hint("rebalance", *levels) if levels else df).write.mode(mode)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(*levels).parquet(path)


def keep_columns(df: DataFrame, table: str, levels: str = "") -> None:
    """Put a file without rows into a new table parted by month, so that it can be read while it has none."""
    if month_of(df) is not None and not path_exists(df.sparkSession, table):
        df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
            .parquet(f"{table}/{levels}{MONTH}=0")


def write_partition(df: DataFrame, table: str, delivery_id: int) -> None:
    """Write (or rewrite an unfinished) partition ``delivery_id`` of ``table``, then commit it."""
    keep_columns(df, table, f"{DELIVERY}=-1/")
    _write(df, f"{table}/{DELIVERY}={delivery_id}", "overwrite", [])
    commit(df.sparkSession, table, [delivery_id])


def read_partition(spark: SparkSession, table: str, delivery_id: int) -> DataFrame:
    """The rows one delivery inserted."""
    return spark.read.parquet(table).where(F.col(DELIVERY) == delivery_id).drop(DELIVERY, MONTH)


def rows_before(spark: SparkSession, table: str, delivery_id: int, inclusive: bool = False,
                months: list[int] | None = None) -> DataFrame | None:
    """Rows inserted by deliveries before ``delivery_id`` (or up to it), None when there are none."""
    existing = read_table(spark, table, months)
    if existing is None:
        return None
    cond = F.col(DELIVERY) <= delivery_id if inclusive else F.col(DELIVERY) < delivery_id
    return existing.where(cond).drop(DELIVERY)


def replace_months(df: DataFrame, table: str) -> None:
    """Replace the months that ``df`` has rows for by these rows; other months stay as they are."""
    keep_columns(df, table)
    df.withColumn(MONTH, month_of(df)).hint("rebalance", MONTH).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(table)


def merge_backlog(spark: SparkSession, table: str, deliveries: DataFrame, keys: list[str],
                  order: str = "record_id", finish=None) -> None:
    """Merge many deliveries (rows tagged with ``delivery``) in one pass, as if merged in id order.

    Per key the earliest delivery wins and, inside it, the smallest ``order``;
    keys already in the table are skipped and so are committed deliveries.
    The partitions written are exactly those that merging one delivery after
    another would write. Where an earlier merge of one of them was cut short,
    they are in fact merged one after another, each replacing what it left.
    """
    found = _deliveries(spark, table)
    ids = sorted(r[0] for r in deliveries.select(DELIVERY).distinct().collect())     # one per day, or the like
    ids = [n for n in ids if not found.get(n)]
    if any(n in found for n in ids):
        for n in ids:
            merge_delivery(spark, table, deliveries.where(F.col(DELIVERY) == n).drop(DELIVERY), keys, n, order, finish)
        return
    if not ids:
        return
    pending = deliveries.where(F.col(DELIVERY).isin(ids))
    rest = [c for c in pending.columns if c not in keys and c != DELIVERY]
    # Earliest delivery first, then the smallest order value inside it.
    picked = pending.groupBy(*keys).agg(F.min(F.struct(DELIVERY, order, *[c for c in rest if c != order])).alias("r"))
    new = picked.select(*keys, F.col(f"r.{DELIVERY}").alias(DELIVERY), *[F.col(f"r.{c}").alias(c) for c in rest])
    existing = _held(spark, table, pending)
    if existing is not None:
        new = new.join(existing.select(*keys), keys, "left_anti")
    if finish:
        new = finish(new)
    keep_columns(new.drop(DELIVERY), table, f"{DELIVERY}=-1/")
    _write(new.select(*[c for c in new.columns if c != DELIVERY], DELIVERY), table, "append", [DELIVERY])
    commit(spark, table, ids)


def table_rows(spark: SparkSession, table: str) -> DataFrame:
    """The table's rows without the columns it is parted by."""
    rows = read_table(spark, table)
    return (spark.read.parquet(table).limit(0).drop(MONTH) if rows is None else rows).drop(DELIVERY)
