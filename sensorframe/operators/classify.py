"""Calendar classifier of instrument status.

Only three features exist - hour, day of week and month - so at most
24 x 7 x 12 = 2,016 distinct feature vectors can occur however large the log
grows. The training rows are therefore pre-aggregated into weighted cells
(features, status, count x class weight) by one map-side combined aggregate,
and the MLlib forest is fitted on that bounded table. Without bootstrap a
tree's splits depend only on weighted class counts per feature value, so
fitting on the cells equals fitting on the rows they summarise. Scoring works
the same way: the model labels the 2,016 calendar cells once, and any number
of rows take their prediction from a broadcast join with that bounded table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURES = ["hour", "day_of_week", "month"]
SEED = 42
TEST_FRACTION = 0.2


def holdout_split(df: DataFrame, keys: list[str], fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Add ``part`` ('train' or 'test') from an MD5 hash of the seed and the row key.

    Membership depends on the key and seed alone, so it is the same for any
    partitioning, row order or engine that can compute MD5; the test share is
    ``fraction`` up to sampling noise.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    # Hexadecimal digits sort like the number they stand for, so the hash needs no conversion.
    threshold = F.lit(f"{int(fraction * 2**32):08x}")
    return df.withColumn("part", F.when(F.md5(text) < threshold, F.lit("test")).otherwise(F.lit("train")))


def class_weights(labelled: DataFrame, label: str = "status") -> DataFrame:
    """Balanced weights ``N / (K x n_c)`` per class; the window spans one row per class."""
    return _weights_of(labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")), label)


def _weights_of(counts: DataFrame, label: str) -> DataFrame:
    everything = Window.partitionBy()
    return counts.select(
        label, "n",
        (F.sum("n").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n"))).alias("weight"),
    )


def counted_cells(rows: DataFrame, *keys: str, label: str = "status") -> DataFrame:
    """Rows folded into cells of ``keys``, features and label, with their number as ``rows``.

    One aggregate pass; the (bounded) cell table is checkpointed, so the rows are
    not read again. It is sorted, because a forest fitted on the same cells in
    another order may differ where splits are equally good.
    """
    from sensorframe.session import checkpointed

    cells = [*keys, *FEATURES, label]
    return checkpointed(rows.groupBy(*cells).agg(F.count(F.lit(1)).alias("rows")).repartition(1).sortWithinPartitions(*cells))


def weighted_cells(cells: DataFrame, label: str = "status") -> DataFrame:
    """Training cells (:func:`counted_cells`) weighted by count x class weight."""
    weights = _weights_of(cells.groupBy(label).agg(F.sum("rows").alias("n")), label).select(label, "weight")
    return cells.join(F.broadcast(weights), label).select(
        *[F.col(x).cast("double").alias(x) for x in FEATURES], F.col(label).cast("string").alias("label_text"),
        (F.col("rows") * F.col("weight")).alias("weight"), "rows",
    )


@dataclass(frozen=True)
class ForestSettings:
    """Forest size and randomness; 100 trees as deep as MLlib allows by default."""

    num_trees: int = 100
    max_depth: int = 30
    feature_subset: str = "sqrt"
    seed: int = SEED

    def key(self) -> tuple:
        return (self.num_trees, self.max_depth, self.feature_subset, self.seed)


def fit_status_forest(train: DataFrame, settings: ForestSettings | None = None, label: str = "status") -> PipelineModel:
    """The forest of :func:`fit_on_cells` for training rows."""
    return fit_on_cells(counted_cells(train, label=label), settings, label)


def fit_on_cells(cells: DataFrame, settings: ForestSettings | None = None, label: str = "status") -> PipelineModel:
    """Mean imputation, standardisation and a class-balanced forest, fitted on weighted cells.

    Standardising is monotone per feature and so leaves the forest's splits
    unchanged; it is kept so that the model accepts raw calendar values.
    ``cells`` are :func:`counted_cells`, at most 2,016 feature vectors x classes, which
    the imputer, scaler, indexer and every tree level read without going back to the log.
    """
    s = settings or ForestSettings()
    weighted = weighted_cells(cells, label)
    raw = [f"{x}_raw" for x in FEATURES]
    stages = [
        Imputer(inputCols=FEATURES, outputCols=raw, strategy="mean"),
        VectorAssembler(inputCols=raw, outputCol="calendar"),
        StandardScaler(inputCol="calendar", outputCol="features", withMean=True, withStd=True),
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        RandomForestClassifier(
            featuresCol="features", labelCol="label", weightCol="weight", numTrees=s.num_trees,
            maxDepth=s.max_depth, featureSubsetStrategy=s.feature_subset, bootstrap=False, seed=s.seed,
            maxBins=32, impurity="gini", cacheNodeIds=True,
        ),
    ]
    fitted = Pipeline(stages=stages).fit(weighted).stages
    # The label indexer is only needed for training; the kept model maps
    # calendar values to a status code.
    labels = fitted[3].labels
    to_status = IndexToString(inputCol="prediction", outputCol="predicted_text", labels=labels)
    return PipelineModel(stages=[fitted[0], fitted[1], fitted[2], fitted[4], to_status])


def calendar_cells(spark: SparkSession) -> DataFrame:
    """Every (hour, day_of_week, month) combination: 2,016 rows."""
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    ).select("hour", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week")).select(
        "hour", "day_of_week", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    return grid


def cell_predictions(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The model's status for each calendar cell, as a bounded lookup table."""
    cells = calendar_cells(spark).select(*[F.col(x).cast("double").alias(x) for x in FEATURES], *[F.col(x).alias(f"{x}_key") for x in FEATURES])
    scored = model.transform(cells)
    return scored.select(
        *[F.col(f"{x}_key").alias(x) for x in FEATURES], F.col("predicted_text").cast("int").alias("predicted")
    )


def predict_status(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach ``predicted`` to rows with calendar features via the broadcast cell table."""
    return rows.join(F.broadcast(lookup), FEATURES, "left")


def classification_metrics(predictions: DataFrame, label: str = "status", predicted: str = "predicted",
                           rows: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and weighted averages.

    Works on the confusion counts (at most classes x classes rows); an
    undefined ratio is 0. ``rows`` names a column that says how many rows each
    prediction stands for; by default it is one.
    """
    conf = predictions.groupBy(label, predicted).agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("n"))
    zero = F.lit(0).cast("long")
    contrib = conf.select(
        F.explode(
            F.array(
                F.struct(F.col(label).alias("c"), F.col("n").alias("sup"), zero.alias("pred"),
                         F.when(F.col(label) == F.col(predicted), F.col("n")).otherwise(zero).alias("tp")),
                F.struct(F.col(predicted).alias("c"), zero.alias("sup"), F.col("n").alias("pred"), zero.alias("tp")),
            )
        ).alias("k")
    ).select("k.*")
    per = contrib.groupBy("c").agg(F.sum("sup").alias("support"), F.sum("pred").alias("pred"), F.sum("tp").alias("tp"))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    classes = per.select(
        F.col("c").cast("string").alias("label"), p.alias("precision"), r.alias("recall"),
        F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0)).alias("f1"), F.col("support").cast("long").alias("support"),
        F.col("tp"),
    )
    total = F.sum("support")
    acc = F.coalesce(F.try_divide(F.sum("tp"), total), F.lit(0.0))
    accuracy = classes.agg(acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), total.cast("long").alias("support")).select(
        F.lit("accuracy").alias("label"), "precision", "recall", "f1", "support"
    )
    macro = classes.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                        total.cast("long").alias("support")).select(F.lit("macro avg").alias("label"), "precision", "recall", "f1", "support")

    def wavg(c: str):
        return F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), total), F.lit(0.0)).alias(c)

    weighted = classes.agg(wavg("precision"), wavg("recall"), wavg("f1"), total.cast("long").alias("support")).select(
        F.lit("weighted avg").alias("label"), "precision", "recall", "f1", "support"
    )
    return classes.drop("tp").unionByName(accuracy).unionByName(macro).unionByName(weighted)
