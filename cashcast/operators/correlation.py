"""Pearson correlations of the modelling columns and the collinearity screen.

All pairs come from one aggregate pass: for each unordered pair the
co-moments over rows where both values are present.  A pair with fewer than
two such rows or with a constant column has no defined correlation and gives
null instead of an error.
"""

from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.operators.features import FEATURE_MATRIX_SQL

# The label, then the model inputs without day_of_month, as the heatmap shows them.
CORRELATION_COLUMNS = [
    "total_cash_out",
    "total_transactions",
    "day_of_week",
    "is_weekend",
    "month",
    "cash_out_lag_1",
    "cash_out_lag_2",
    "cash_out_rolling_mean_3d",
]
COLLINEAR_THRESHOLD = 0.9


def _pair_r(a: str, b: str) -> F.Column:
    ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
    sxy = F.regr_sxy(ya, xb)
    sxx = F.regr_sxx(ya, xb)
    syy = F.regr_syy(ya, xb)
    denom = F.sqrt(sxx * syy)
    if a == b:
        return F.when(sxx > 0, F.lit(1.0))
    # Clamp rounding just outside [-1, 1]; undefined pairs stay null.
    return F.when(denom > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / denom)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long table (feature_a, feature_b, r) of every ordered pair of ``cols``."""
    pairs = list(combinations_with_replacement(cols, 2))
    stats = df.agg(*[_pair_r(a, b).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    entries = []
    for i, (a, b) in enumerate(pairs):
        entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"r{i}").alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), F.col(f"r{i}").alias("r")))
    return stats.select(F.inline(F.array(*entries)))


def _correlation_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                r = f"CASE WHEN regr_sxx({a}, {a}) > 0 THEN 1.0 END"
            else:
                x, y = sorted([a, b], key=cols.index)
                r = (
                    f"CASE WHEN regr_sxx({x}, {y}) * regr_syy({x}, {y}) > 0 THEN "
                    f"greatest(-1.0, least(1.0, regr_sxy({x}, {y}) / sqrt(regr_sxx({x}, {y}) * regr_syy({x}, {y})))) END"
                )
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST({r} AS DOUBLE) AS r FROM f")
    return f"WITH f AS ({FEATURE_MATRIX_SQL})\n" + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql(CORRELATION_COLUMNS)


def screen_collinear(df: DataFrame, candidates: list[str], label: str, threshold: float = COLLINEAR_THRESHOLD) -> DataFrame:
    """Keep or drop each candidate predictor.

    A candidate is dropped when another candidate correlates with it above
    ``threshold`` (in absolute value) and is more closely tied to the label
    (larger |r| with the label, then the smaller name).  ``dropped_for`` names
    the strongest such partner.  The decision for each candidate looks at all
    others, dropped or not, so it does not depend on processing order.
    """
    cm = correlation_matrix(df, [label] + candidates)
    label_r = cm.where((F.col("feature_a") == label) & (F.col("feature_b") != label)).select(
        F.col("feature_b").alias("feature"), F.coalesce(F.abs("r"), F.lit(0.0)).alias("label_r")
    )
    pairs = cm.where(
        (F.col("feature_a") != label) & (F.col("feature_b") != label) & (F.col("feature_a") != F.col("feature_b"))
    ).where(F.abs("r") > threshold)
    a = label_r.alias("a")
    b = label_r.alias("b")
    strong = (
        pairs.join(a, F.col("feature_a") == F.col("a.feature"))
        .join(b, F.col("feature_b") == F.col("b.feature"))
        .where(
            (F.col("b.label_r") > F.col("a.label_r"))
            | ((F.col("b.label_r") == F.col("a.label_r")) & (F.col("feature_b") < F.col("feature_a")))
        )
    )
    w = Window.partitionBy("feature_a").orderBy(F.col("b.label_r").desc(), F.col("feature_b").asc())
    best = strong.withColumn("k", F.row_number().over(w)).where(F.col("k") == 1).select(
        F.col("feature_a").alias("feature"), F.col("feature_b").alias("dropped_for")
    )
    out = label_r.join(best, "feature", "left")
    return out.select("feature", "label_r", F.col("dropped_for").isNull().alias("kept"), "dropped_for")


def _collinearity_sql(candidates: list[str], label: str, threshold: float = COLLINEAR_THRESHOLD) -> str:
    return f"""
WITH cm AS ({_correlation_sql([label] + candidates)}),
lr AS (SELECT feature_b AS feature, coalesce(abs(r), 0.0) AS label_r FROM cm
       WHERE feature_a = '{label}' AND feature_b <> '{label}'),
strong AS (
  SELECT c.feature_a, c.feature_b, b.label_r AS partner_r FROM cm c
  JOIN lr a ON a.feature = c.feature_a JOIN lr b ON b.feature = c.feature_b
  WHERE c.feature_a <> c.feature_b AND abs(c.r) > {threshold}
    AND (b.label_r > a.label_r OR (b.label_r = a.label_r AND c.feature_b < c.feature_a))
),
best AS (
  SELECT feature_a, feature_b FROM (
    SELECT *, row_number() OVER (PARTITION BY feature_a ORDER BY partner_r DESC, feature_b) AS rn FROM strong
  ) WHERE rn = 1
)
SELECT lr.feature, lr.label_r, best.feature_b IS NULL AS kept, best.feature_b AS dropped_for
FROM lr LEFT JOIN best ON best.feature_a = lr.feature
"""


def _same_day_screen_sql() -> str:
    from cashcast.operators.features import SAME_DAY_LABEL, SAME_DAY_PREDICTORS

    return _collinearity_sql(SAME_DAY_PREDICTORS, SAME_DAY_LABEL)


COLLINEARITY_SCREEN_SQL = _same_day_screen_sql()


# Predictors of which the others leave less than this share of the variance unexplained are dropped.
REDUNDANT_SHARE = 0.1
_NOTHING = 1e-9


def own_shares(r: np.ndarray) -> np.ndarray:
    """For each variable of a correlation matrix, the share of its variance that the others do not explain."""
    out = np.zeros(len(r))
    for i in range(len(r)):
        if r[i, i]:
            others = np.delete(np.arange(len(r)), i)
            weights = np.linalg.lstsq(r[np.ix_(others, others)], r[others, i], rcond=1e-12)[0] if len(others) else np.zeros(0)
            out[i] = 1 - r[i, others] @ weights
    return np.where(out < _NOTHING, 0.0, out)


def drop_redundant(df: DataFrame, features: list[str], least_share: float = REDUNDANT_SHARE) -> DataFrame:
    """Drop predictors that the others together nearly reproduce, the most redundant one first.

    One pass over the rows gives all correlations; what follows works on that
    small matrix.  ``vif`` is one over a predictor's own share of variance, as it
    was when it was dropped or, if kept, at the end.  It is null where
    nothing of its own is left, as for a predictor with a single value.
    """
    names = sorted(features)
    usable = df.where(reduce(and_, [F.col(c).isNotNull() for c in names])).select(*[F.col(c).cast("double").alias(c) for c in names])
    pairs = [(i, j) for i in range(len(names)) for j in range(i)]
    spread = [F.stddev_pop(c) for c in names]
    found = usable.agg(*spread, *[_pair_r(names[i], names[j]) for i, j in pairs]).first()
    r = np.diag([1.0 if s else 0.0 for s in found[: len(names)]])
    for (i, j), value in zip(pairs, found[len(names) :]):
        r[i, j] = r[j, i] = value or 0.0
    left, rows = list(range(len(names))), []
    while left:
        shares = own_shares(r[np.ix_(left, left)])
        worst = int(shares.argmin())
        if shares[worst] >= least_share:
            rows += [(names[i], True, None, float(1 / share)) for i, share in zip(left, shares)]
            break
        rows.append((names[left.pop(worst)], False, len(rows) + 1, float(1 / shares[worst]) if shares[worst] else None))
    return df.sparkSession.createDataFrame(rows, "feature string, kept boolean, drop_order int, vif double")
