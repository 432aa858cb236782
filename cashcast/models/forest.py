"""Random-forest regressors over the feature matrices.

A model is a two-stage ``PipelineModel``: a ``VectorAssembler`` holding the
ordered predictor list and the fitted forest.  Saving the pipeline therefore
saves the predictor order with the model, and a reloaded model scores any
frame that has those columns.

Training frames are checkpointed before fitting: MLlib makes several passes
(split candidates, bagging, one pass per tree level) and each would otherwise
recompute the whole feature plan.
"""

from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.models.growing import bin_edges, grow_trees
from cashcast.operators.splits import exclusive_prefix_sum
from cashcast.sources import sinks

# Nodes of the forests that were loaded in this session, by tree and id.
_NODES: WeakKeyDictionary[PipelineModel, pa.Table] = WeakKeyDictionary()
# Rows of a training frame that one task scans in each pass.
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class ForestSettings:
    """Forest size and shape."""

    num_trees: int = 100
    max_depth: int = 12
    seed: int = 42
    max_bins: int = 32
    # Memory for one task's split statistics; None sizes it from the executor
    # heap (see split_memory_mb).
    max_memory_mb: int | None = None


def split_memory_mb(spark) -> int:
    """Per-task memory for split statistics.

    Every concurrently running task holds one such buffer, so the budget is a
    share of the executor heap divided by its task slots, clamped to
    [16, 1024] MB.  A smaller budget only means more passes over the data.
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    if sc.master.startswith("local"):
        heap_mb = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() / 2**20
        slots = sc.defaultParallelism
    else:
        heap_mb = _size_mb(conf.get("spark.executor.memory", "1g"))
        slots = int(conf.get("spark.executor.cores", "1"))
    return int(min(1024, max(16, heap_mb * 0.25 / max(1, slots))))


def _size_mb(text: str) -> float:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    t = text.strip().lower().rstrip("b")
    return float(t[:-1]) * units[t[-1]] if t and t[-1] in units else float(t) / 2**20


def forest_pipeline(predictors: list[str], label: str, settings: ForestSettings = ForestSettings(), memory_mb: int = 64) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(predictors), outputCol="features", handleInvalid="error")
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy="all",
        maxBins=settings.max_bins,
        seed=settings.seed,
        maxMemoryInMB=settings.max_memory_mb or memory_mb,
        cacheNodeIds=True,
    )
    return Pipeline(stages=[assembler, rf])


def complete_rows(df: DataFrame, predictors: list[str], label: str) -> DataFrame:
    """Rows whose label and predictors are all present (NaN counts as missing)."""
    cond = F.lit(True)
    for c in [label] + list(predictors):
        col = F.col(c)
        cond = cond & col.isNotNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            cond = cond & ~F.isnan(col)
    return df.where(cond)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a frame into the shared folder, cutting its lineage.

    Rows are spread over at least all task slots, and over more partitions as
    their number grows: adaptive execution coalesces a result by its bytes,
    but every pass MLlib makes over a frame runs one task per partition.
    """
    return spread(sinks.stored_once(df))


def spread(stored: DataFrame) -> DataFrame:
    """Deal out stored rows as :func:`materialize` does, and store them so."""
    spark = stored.sparkSession
    partitions = max(spark.sparkContext.defaultParallelism, -(-stored.count() // ROWS_PER_PARTITION))
    return stored.repartition(partitions).checkpoint(eager=True)


def fit_forest(train: DataFrame, predictors: list[str], label: str, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit a forest on all rows of ``train``, whose predictors and label must not be missing.

    The trees are grown by :mod:`cashcast.models.growing` and put into the
    saved form of an MLlib forest, which scores, saves and loads them.
    """
    return fit_forests(train, predictors, label, [settings.num_trees], settings)[0]


def fit_forests(
    train: DataFrame, predictors: list[str], label: str, tree_counts: list[int], settings: ForestSettings = ForestSettings()
) -> list[PipelineModel]:
    """One forest for each number of trees, as :func:`fit_forest` fits it.

    A tree depends on the seed and its own number alone, so a smaller forest is
    made of the first trees of the largest.
    """
    spark = train.sparkSession
    memory = settings.max_memory_mb or split_memory_mb(spark)
    sizes = [replace(settings, num_trees=count) for count in tree_counts]
    frames = [forest_pipeline(predictors, label, size, memory).fit(train.limit(2)) for size in sizes]
    edges = bin_edges(train, predictors, settings.max_bins)
    present = F.when(F.isnan(F.col(label).cast("double")), None).otherwise(F.col(label).cast("double"))
    present = F.coalesce(present, F.raise_error(F.lit(f"rows to fit a forest on need a value in {label}")).cast("double"))
    rows = frames[0].stages[0].transform(train).select(vector_to_array("features").alias("x"), present.alias("y"))
    nodes = spark.createDataFrame(grow_trees(rows, edges, max(tree_counts), settings.max_depth, settings.seed))
    return [_as_model(frame, nodes.where(F.col("tree") < count)) for frame, count in zip(frames, tree_counts)]


def _as_model(frame: PipelineModel, nodes: DataFrame) -> PipelineModel:
    """The model ``frame`` with the trees of ``nodes`` in place of its own."""
    spark = nodes.sparkSession
    split, mean = F.col("left") >= 0, F.col("total") / F.col("rows")
    data = F.struct(
        F.col("node").cast("int").alias("id"),
        mean.alias("prediction"),
        F.greatest(F.lit(0.0), F.col("squares") / F.col("rows") - mean * mean).alias("impurity"),
        F.array("rows", "total", "squares").alias("impurityStats"),
        F.col("rows").cast("long").alias("rawCount"),
        F.when(split, F.col("gain")).otherwise(-1.0).alias("gain"),
        F.col("left").cast("int").alias("leftChild"),
        F.when(split, F.col("left") + 1).otherwise(-1).cast("int").alias("rightChild"),
        F.struct(
            F.col("feature").cast("int").alias("featureIndex"),
            F.when(split, F.array("threshold")).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    folder = f"{sinks.shared_root(spark).rstrip('/')}/cashcast-forests/{sinks.run_id()}"
    save_model(frame, folder)
    nodes.select(F.col("tree").alias("treeID"), data.alias("nodeData")).write.mode("overwrite").parquet(f"{folder}/{_node_table(frame)}")
    model = load_model(folder)
    sinks.remove_own_folder(spark, folder)
    return model


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the forest's ``prediction``, the same that the model's ``transform`` adds.

    Every batch of rows takes one step down a tree at a time.  The trees are sent
    as a few arrays, which load faster than a forest of node objects.
    """
    if model not in _NODES:
        return model.transform(df).select(*df.columns, "prediction")
    predict = F.arrow_udf(_predictions(_NODES[model]), "double")
    return df.withColumn("prediction", predict(F.array(*[F.col(c).cast("double") for c in predictor_list(model)])))


def _predictions(nodes: pa.Table):
    """The mean prediction of all trees for arrays of predictors; ``nodes`` come by tree and id, from 0."""
    columns = {c: nodes.column(c).to_numpy() for c in nodes.column_names}
    roots = np.flatnonzero(columns["id"] == 0)
    first = np.repeat(roots, np.diff(np.append(roots, len(nodes))))
    leaf = columns["leftChild"] < 0
    # A leaf is its own child, so rows that arrive early wait there.
    children = [np.where(leaf, np.arange(len(nodes)), columns[side] + first) for side in ("leftChild", "rightChild")]
    children = np.stack(children, axis=1).ravel().astype(np.int32)
    feature = np.where(leaf, 0, columns["feature"]).astype(np.int32)
    threshold, prediction = np.where(leaf, np.inf, columns["threshold"]), columns["prediction"]
    steps, level = 0, roots[~leaf[roots]]
    while len(level):
        level = np.concatenate([children[2 * level], children[2 * level + 1]])
        steps, level = steps + 1, level[~leaf[level]]

    def run(values: pa.Array) -> pa.Array:
        x = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        if np.isnan(x).any():
            raise ValueError("rows to score need a value in every predictor")
        width, x = x.shape[1], x.ravel()
        start, total = np.arange(len(values)) * width, np.zeros(len(values))
        for root in roots:
            at = np.full(len(values), root)
            for _ in range(steps):
                right = x.take(start + feature.take(at)) > threshold.take(at)
                at = children.take(2 * at + right)
            total += prediction.take(at)
        return pa.array(total / len(roots))

    return run


def _node_table(model: PipelineModel) -> str:
    """Where a saved model keeps the nodes of its trees."""
    return f"stages/{len(model.stages) - 1}_{model.stages[-1].uid}/data"


def _node_depths(nodes: pd.DataFrame) -> pd.DataFrame:
    """Depth of each node of one tree; parents have smaller ids than their children."""
    nodes = nodes.sort_values("id")
    depth = dict.fromkeys(nodes["id"], 0)
    for node, left, right in nodes[["id", "left", "right"]].itertuples(index=False):
        if left >= 0:
            depth[left] = depth[right] = depth[node] + 1
    return nodes[["treeID", "id"]].assign(depth=list(depth.values()))


def cut_forest(model: PipelineModel, path: str, max_depth: int, min_split: int) -> PipelineModel:
    """The forest as if fitted with a smaller depth and a smallest splittable node.

    A split depends only on the rows that reach its node, so turning nodes
    into leaves at ``max_depth``, and where fewer than ``min_split`` rows
    arrived, gives the smaller forest without another fit.  ``path`` is a
    new folder; the cut model is stored in ``path``/cut.
    """
    save_model(model, f"{path}/whole")
    save_model(model, f"{path}/cut")
    table = _node_table(model)
    spark = SparkSession.active()
    nodes = spark.read.parquet(f"{path}/whole/{table}")
    depths = (
        nodes.select("treeID", "nodeData.id", F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"))
        .groupBy("treeID")
        .applyInPandas(_node_depths, "treeID int, id int, depth int")
    )
    leaf = (F.col("depth") >= max_depth) | (F.col("nodeData.rawCount") < min_split)
    kept = nodes.withColumn("id", F.col("nodeData.id")).join(depths, ["treeID", "id"]).select(
        "treeID",
        F.when(leaf, F.col("nodeData").withField("leftChild", F.lit(-1)).withField("rightChild", F.lit(-1)))
        .otherwise(F.col("nodeData"))
        .alias("nodeData"),
    )
    kept.write.mode("overwrite").parquet(f"{path}/cut/{table}")
    return load_model(f"{path}/cut")


def error_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: rows scored, mean absolute error and root mean squared error."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def predictor_list(model: PipelineModel) -> list[str]:
    """The ordered predictors a saved pipeline expects."""
    return list(model.stages[0].getInputCols())


def feature_importances(model: PipelineModel, spark) -> DataFrame:
    """Impurity importances (normalized to sum to 1) ranked, ties by name."""
    names = predictor_list(model)
    weights = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(names, [float(w) for w in weights])), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def shuffled_importance(model: PipelineModel, rows: DataFrame, label: str, keys: list[str], seed: int = 42) -> DataFrame:
    """How much the mean absolute error grows when one predictor's values are dealt out anew among ``rows``.

    ``keys`` identify a row.  Rows are numbered once in the order of their keys and
    once for each predictor in a random order; a row takes the value of the row
    whose random number equals its own, so every value is used exactly once.
    All orders are distributed sorts.
    """
    one = rows.select(*keys, label, *predictor_list(model)).withColumn("one", F.lit(1))
    numbered = exclusive_prefix_sum(one, [F.col(k) for k in keys], "one", "place").drop("one")
    mae = error_metrics(score(model, numbered), label).first()["mae"]
    results = []
    for name in sorted(predictor_list(model)):
        dealt = numbered.select(*keys, F.col(name).alias("dealt"), F.lit(1).alias("one"), F.xxhash64(F.lit(seed), F.lit(name), *keys).alias("luck"))
        dealt = exclusive_prefix_sum(dealt, [F.col("luck"), *[F.col(k) for k in keys]], "one", "place").select("place", "dealt")
        shuffled = numbered.join(dealt, "place").withColumn(name, F.col("dealt"))
        results.append((name, mae, error_metrics(score(model, shuffled), label).first()["mae"]))
    scores = rows.sparkSession.createDataFrame(results, "feature string, mae double, shuffled_mae double")
    scores = scores.withColumn("importance", F.col("shuffled_mae") - F.col("mae"))
    order = Window.orderBy(F.desc("importance"), "feature")  # one row per predictor
    return scores.withColumn("rank", F.row_number().over(order).cast("int"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    model = PipelineModel.load(path)
    nodes = SparkSession.active().read.parquet(f"{path}/{_node_table(model)}").select("treeID", "nodeData.*")
    threshold = F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")
    nodes = nodes.select("treeID", "id", "leftChild", "rightChild", "prediction", F.col("split.featureIndex").alias("feature"), threshold)
    _NODES[model] = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    return model
