"""Many least-squares fits at once, from grouped moments.

Each forecast job fits ``y ~ hour + day_of_week + month`` with an intercept on
features standardised by their mean and population deviation. Such a fit only
depends on the group's means and (co)variances, so all jobs are fitted by one
grouped aggregate that combines map-side - a station holding a third of the
rows costs one partial aggregate like any other - followed by closed-form
column arithmetic. Nothing is collected and no per-group Python runs.

The minimum-norm solution of ``R w = b`` (``R`` the feature correlation matrix
with zero rows for constant features, ``b_j = cov(x_j, y) / sd(x_j)``) comes
from the Cayley-Hamilton identity of the 3 x 3 matrix: with ``e1`` its trace,
``e2`` the sum of principal 2 x 2 minors and ``e3`` its determinant,

* rank 3: ``w = (R^2 - e1 R + e2 I) b / e3``
* rank 2: ``w = (e1 I - R) b / e2`` (``b`` lies in the range of ``R``)
* rank 1: ``w = b / e1``
* rank 0: ``w = 0``

which equals the pseudo-inverse solution a least-squares solver returns.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["hour", "day_of_week", "month"]
# Fixed centres of the features, so that sums of squares keep their precision.
CENTRES = {"hour": 11.5, "day_of_week": 3.0, "month": 6.5}
# Rank tolerance on the symmetric functions of the correlation matrix.
RANK_TOLERANCE = 1e-12
_PAIRS = [(0, 1), (0, 2), (1, 2)]


def moment_aggregates(total: str = "y", rows: Column | None = None) -> list[Column]:
    """Aggregates giving ``n``, feature means and covariances, ``mean_y`` and ``cov_<x>_y``.

    A row may stand for several readings with equal features: ``rows`` is then
    their number and ``total`` the sum of their values.
    """
    rows = F.lit(1) if rows is None else rows
    n = F.sum(rows)
    centred = {x: F.col(x) - F.lit(CENTRES[x]) for x in FEATURES}
    mean = {x: F.sum(rows * c) / n for x, c in centred.items()}
    mean_y = F.sum(total) / n
    return [
        n.alias("n"), mean_y.alias("mean_y"),
        *[(mean[x] + F.lit(CENTRES[x])).alias(f"mean_{x}") for x in FEATURES],
        *[(F.sum(rows * c * c) / n - mean[x] * mean[x]).alias(f"var_{x}") for x, c in centred.items()],
        *[(F.sum(c * F.col(total)) / n - mean[x] * mean_y).alias(f"cov_{x}_y") for x, c in centred.items()],
        *[(F.sum(rows * centred[i] * centred[j]) / n - mean[i] * mean[j]).alias(f"cov_{i}_{j}")
          for i, j in combinations(FEATURES, 2)],
    ]


def fit_from_moments(moments: DataFrame, keep: list[str], features: list[str] = FEATURES) -> DataFrame:
    """Unscaled coefficients of the minimum-norm standardised fit, one row per group.

    ``moments`` has the columns of :func:`moment_aggregates`; the result keeps
    ``keep`` and ``n`` and adds ``intercept`` and ``b_<feature>``. A constant
    feature (zero deviation) gets weight 0.
    """
    sd = [F.sqrt(F.greatest(F.col(f"var_{x}"), F.lit(0.0))) for x in features]
    live = [s > 0 for s in sd]
    step = moments.select(
        *keep, "n", "mean_y", *[f"mean_{x}" for x in features],
        *[s.alias(f"sd{i}") for i, s in enumerate(sd)],
        *[F.when(live[i], F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"r{i}{i}") for i in range(3)],
        *[
            F.when(live[i] & live[j], F.col(f"cov_{features[i]}_{features[j]}") / (sd[i] * sd[j]))
            .otherwise(F.lit(0.0)).alias(f"r{i}{j}")
            for i, j in _PAIRS
        ],
        *[F.when(live[i], F.col(f"cov_{x}_y") / sd[i]).otherwise(F.lit(0.0)).alias(f"b{i}") for i, x in enumerate(features)],
    )

    def r(i: int, j: int) -> Column:
        return F.col(f"r{min(i, j)}{max(i, j)}")

    rb = [sum((r(i, k) * F.col(f"b{k}") for k in range(3)), F.lit(0.0)) for i in range(3)]
    step = step.select("*", *[c.alias(f"rb{i}") for i, c in enumerate(rb)])
    rrb = [sum((r(i, k) * F.col(f"rb{k}") for k in range(3)), F.lit(0.0)) for i in range(3)]
    e1 = r(0, 0) + r(1, 1) + r(2, 2)
    e2 = (r(0, 0) * r(1, 1) - r(0, 1) ** 2) + (r(0, 0) * r(2, 2) - r(0, 2) ** 2) + (r(1, 1) * r(2, 2) - r(1, 2) ** 2)
    e3 = (
        r(0, 0) * (r(1, 1) * r(2, 2) - r(1, 2) ** 2)
        - r(0, 1) * (r(0, 1) * r(2, 2) - r(1, 2) * r(0, 2))
        + r(0, 2) * (r(0, 1) * r(1, 2) - r(1, 1) * r(0, 2))
    )
    step = step.select("*", *[c.alias(f"rrb{i}") for i, c in enumerate(rrb)], e1.alias("e1"), e2.alias("e2"), e3.alias("e3"))
    tol = F.lit(RANK_TOLERANCE)
    weights = [
        F.when(F.col("e3") > tol, (F.col(f"rrb{i}") - F.col("e1") * F.col(f"rb{i}") + F.col("e2") * F.col(f"b{i}")) / F.col("e3"))
        .when(F.col("e2") > tol, (F.col("e1") * F.col(f"b{i}") - F.col(f"rb{i}")) / F.col("e2"))
        .when(F.col("e1") > tol, F.col(f"b{i}") / F.col("e1"))
        .otherwise(F.lit(0.0))
        for i in range(3)
    ]
    step = step.select("*", *[w.alias(f"w{i}") for i, w in enumerate(weights)])
    coef = [F.when(F.col(f"sd{i}") > 0, F.col(f"w{i}") / F.col(f"sd{i}")).otherwise(F.lit(0.0)) for i in range(3)]
    step = step.select(*keep, "n", "mean_y", *[f"mean_{x}" for x in features], *[c.alias(f"b_{x}") for c, x in zip(coef, features)])
    intercept = F.col("mean_y") - sum((F.col(f"b_{x}") * F.col(f"mean_{x}") for x in features), F.lit(0.0))
    return step.select(*keep, "n", intercept.alias("intercept"), *[f"b_{x}" for x in features])


def feature_scaling(moments: DataFrame, keep: list[str], features: list[str] = FEATURES) -> DataFrame:
    """Training mean and population deviation per feature; a zero deviation becomes 1.0."""
    cols = []
    for x in features:
        sd = F.sqrt(F.greatest(F.col(f"var_{x}"), F.lit(0.0)))
        cols += [F.col(f"mean_{x}").alias(f"mean_{x}"), F.when(sd > 0, sd).otherwise(F.lit(1.0)).alias(f"scale_{x}")]
    return moments.select(*keep, "n", *cols)


def fitted_value(features: list[str] = FEATURES) -> Column:
    """The linear fit ``intercept + sum(b_x * x)`` at a row's feature values."""
    return F.col("intercept") + sum((F.col(f"b_{x}") * F.col(x) for x in features), F.lit(0.0))
