"""Forest jobs: the same-day model and the past-only forecaster.

The same-day forest predicts a day's cash out from inputs of that same day,
including a rolling mean that contains the label; it reproduces the
published training workflow and its error figures, but cannot score a day
before it happens.  The forecaster
(``train_past_only_forest``) uses only earlier days, is split by date, and
is the model the evening forecast, the three-day forecast and the
model-driven refill alerts load.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.functions import day_of_week, is_weekend
from cashcast.models import forest
from cashcast.models.forest import ForestSettings
from cashcast.models.quantiles import forest_quantiles
from cashcast.operators import cleaning, deliveries, policy, positions, profile, splits
from cashcast.operators.features import PAST_ONLY_LABEL, PAST_ONLY_PREDICTORS, SAME_DAY_LABEL, SAME_DAY_PREDICTORS
from cashcast.plans.panel import machine_panel, past_only_feature_matrix, require_daily_rows, same_day_feature_matrix
from cashcast.sources import sinks, tables

PAST_ONLY_MODEL = "past_only_forest"
# Up to 99.9 % certainty, the share of days on which a machine should not run dry.
DEMAND_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return sinks.job_dir(spark, source_dir, "models", name)


# --- the same-day model ----------------------------------------------------------


def _positional_frames(spark: SparkSession, source_dir: str):
    require_daily_rows(spark, source_dir)
    fm = splits.positional_split(same_day_feature_matrix(spark, source_dir))
    cols = SAME_DAY_PREDICTORS + [SAME_DAY_LABEL, "split"]
    fm = forest.materialize(fm.select(*cols))
    usable = forest.complete_rows(fm, SAME_DAY_PREDICTORS, SAME_DAY_LABEL)
    return fm, usable


def same_day_forest_report(
    spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings()
) -> tuple[DataFrame, DataFrame]:
    """Held-out errors and ranked importances of one forest fitted on the positional train rows."""
    fm, usable = _positional_frames(spark, source_dir)
    train, test = (usable.where(F.col("split") == side) for side in ("train", "test"))
    model = forest.fit_forest(train, SAME_DAY_PREDICTORS, SAME_DAY_LABEL, settings)
    counts = fm.agg(F.count("*").alias("all_rows")).crossJoin(
        usable.agg(
            F.count(F.when(F.col("split") == "train", True)).alias("train_rows"),
            F.count(F.when(F.col("split") == "test", True)).alias("test_rows"),
            F.count("*").alias("usable_rows"),
        )
    )
    errors = counts.crossJoin(forest.error_metrics(forest.score(model, test), SAME_DAY_LABEL)).select(
        "train_rows", "test_rows", (F.col("all_rows") - F.col("usable_rows")).alias("dropped_rows"), "mae", "rmse"
    )
    return errors, forest.feature_importances(model, spark)


def train_evaluate_forest(spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Fit on the positional train rows, score the test rows: MAE and RMSE."""
    return same_day_forest_report(spark, source_dir, settings)[0]


def forest_feature_importance(spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Rank the same-day forest's predictors by impurity importance."""
    return same_day_forest_report(spark, source_dir, settings)[1]


def export_forest_model(spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Refit the same-day forest on all complete rows, save it (overwriting)
    and return the predictor order read back from the saved model."""
    require_daily_rows(spark, source_dir)
    fm = same_day_feature_matrix(spark, source_dir).select(*SAME_DAY_PREDICTORS, SAME_DAY_LABEL)
    usable = forest.materialize(forest.complete_rows(fm, SAME_DAY_PREDICTORS, SAME_DAY_LABEL))
    model = forest.fit_forest(usable, SAME_DAY_PREDICTORS, SAME_DAY_LABEL, settings)
    path = model_path(spark, source_dir, "same_day_forest")
    forest.save_model(model, path)
    names = forest.predictor_list(forest.load_model(path))
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


# --- the past-only forecaster ---------------------------------------------------------


def _past_only_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past-only rows with a label, with the date split of the baseline errors."""
    require_daily_rows(spark, source_dir)
    past = sinks.stored_once(past_only_feature_matrix(spark, source_dir))  # the cutoff is found first, but rows are built once
    split = splits.chronological_split(past, "date")
    return forest.spread(split.where(F.col(PAST_ONLY_LABEL).isNotNull()))


def _fit_and_score(rows: DataFrame, settings: ForestSettings) -> tuple[PipelineModel, DataFrame]:
    """The forecaster fitted on the training dates, and the later rows with its predictions."""
    model = forest.fit_forest(rows.where(F.col("split") == "train"), PAST_ONLY_PREDICTORS, PAST_ONLY_LABEL, settings)
    return model, forest.score(model, rows.where(F.col("split") == "test"))


def forest_safety_buffers(
    spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings(), scored: DataFrame | None = None
) -> DataFrame:
    """Tiers and cash buffers sized by the forecaster's errors on days it was not fitted on.

    ``scored`` are these days with their predictions, where the caller has them already.
    """
    if scored is None:
        _, scored = _fit_and_score(_past_only_split(spark, source_dir), settings)
    return policy.buffer_report(scored, "prediction").withColumnRenamed("scored_days", "test_days")


def forest_error_by_location(spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """The forecaster's held-out errors per site type, beside the naive forecast's."""
    _, scored = _fit_and_score(_past_only_split(spark, source_dir), settings)
    return policy.forecast_error_by_location(scored, profile.latest_location_keys(tables.master(spark, source_dir)))


def heldout_predictor_importance(spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings(), seed: int = 42) -> DataFrame:
    """What each predictor is worth to the forecaster on days it was not fitted on."""
    rows = _past_only_split(spark, source_dir)
    model, _ = _fit_and_score(rows, settings)
    return forest.shuffled_importance(model, rows.where(F.col("split") == "test"), PAST_ONLY_LABEL, ["atm_number", "date"], seed)


def forecast_demand_quantiles(spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """How much cash each held-out machine-day may need, at rising certainty.

    Also writes the table ``demand_quantile_coverage``: the share of these days
    that each level covers, and the share covered by the forecast plus the
    buffers of :func:`forest_safety_buffers`.
    """
    rows = _past_only_split(spark, source_dir)
    model, scored = _fit_and_score(rows, settings)
    train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
    keys = ["atm_number", "date"]
    found = forest_quantiles(model, train, test, PAST_ONLY_LABEL, keys, DEMAND_LEVELS)
    out = sinks.write_table(
        test.select(*keys, PAST_ONLY_LABEL).join(found, keys), sinks.job_dir(spark, source_dir, "demand_quantiles", sinks.run_id())
    )
    shares = F.array(*[
        F.struct(F.lit(name).alias("forecast"), F.avg((F.col(PAST_ONLY_LABEL) <= F.col(name)).cast("int")).alias("covered")) for name in DEMAND_LEVELS
    ])
    buffers = policy.buffer_report(scored, "prediction")
    by_buffer = buffers.agg((F.sum(F.col("coverage") * F.col("scored_days")) / F.sum("scored_days")).alias("covered"))
    report = out.agg(shares.alias("s")).select(F.inline("s")).unionByName(by_buffer.withColumn("forecast", F.lit("buffer")))
    sinks.write_table(report, sinks.job_dir(spark, source_dir, "demand_quantile_coverage"))
    return out


def _train_forecaster(spark: SparkSession, source_dir: str, settings: ForestSettings) -> tuple[DataFrame, DataFrame]:
    """Fit and save the forecaster; return all its rows, and the later ones with its predictions."""
    rows = _past_only_split(spark, source_dir)
    model, scored = _fit_and_score(rows, settings)
    forest.save_model(model, model_path(spark, source_dir, PAST_ONLY_MODEL))
    return rows, scored


def train_past_only_forest(spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Fit the forecaster on the training dates, score the later dates beside the
    naive baseline, and save the model with its predictor order."""
    rows, scored = _train_forecaster(spark, source_dir, settings)
    err = F.col(PAST_ONLY_LABEL) - F.col("prediction")
    summary = scored.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(F.col(PAST_ONLY_LABEL) - F.col("past_mean_3"))).alias("baseline_mae"),
    )
    counts = rows.agg(
        F.count(F.when(F.col("split") == "train", True)).cast("bigint").alias("train_rows"),
        F.count(F.when(F.col("split") == "test", True)).cast("bigint").alias("test_rows"),
    )
    return counts.crossJoin(summary).select("train_rows", "test_rows", "mae", "rmse", "baseline_mae")


def saved_forecaster(spark: SparkSession, source_dir: str) -> PipelineModel:
    """Load the saved forecaster, training it first when none is saved yet."""
    path = model_path(spark, source_dir, PAST_ONLY_MODEL)
    if not sinks.table_exists(spark, path):
        train_past_only_forest(spark, source_dir).collect()
    return forest.load_model(path)


def forecast_state(panel: DataFrame) -> DataFrame:
    """Per machine: last data day, last three cash_out values (oldest first,
    null where a day is missing) and the last known withdrawal count.

    Only each machine's last three days are read, picked with a per-machine
    window whose size is bounded by the days in the period.
    """
    w = Window.partitionBy("atm_number").orderBy(F.col("date").desc())
    last = panel.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 3)
    per = last.groupBy("atm_number").agg(
        F.max("date").alias("last_date"),
        F.max(F.when(F.col("rn") == 1, F.struct("cash_out", "transactions"))).alias("r1"),
        F.max(F.when(F.col("rn") == 2, F.struct("cash_out"))).alias("r2"),
        F.max(F.when(F.col("rn") == 3, F.struct("cash_out"))).alias("r3"),
    )
    return per.select(
        "atm_number",
        "last_date",
        F.array(F.col("r3.cash_out"), F.col("r2.cash_out"), F.col("r1.cash_out")).alias("history"),
        F.coalesce(F.col("r1.transactions"), F.lit(0)).cast("bigint").alias("prev_transactions"),
    )


def features_after(state: DataFrame, horizon: int) -> DataFrame:
    """Past-only features of the day ``horizon`` days after the last data day,
    computed from the (possibly extended) history as for an appended row."""
    fd = F.date_add("last_date", horizon)
    recent = F.filter(F.slice("history", -3, 3), lambda x: x.isNotNull())
    mean3 = F.when(
        F.size(recent) > 0, F.aggregate(recent, F.lit(0.0), lambda a, x: a + x) / F.size(recent)
    ).otherwise(F.lit(0.0))
    return state.withColumns(
        {
            "forecast_date": fd,
            "day_of_week": day_of_week(fd).cast("int"),
            "day_of_month": F.dayofmonth(fd).cast("int"),
            "month": F.month(fd).cast("int"),
            "is_weekend": is_weekend(fd).cast("int"),
            "lag_1": F.coalesce(F.element_at("history", -1), F.lit(0.0)),
            "lag_2": F.coalesce(F.element_at("history", -2), F.lit(0.0)),
            "past_mean_3": mean3,
        }
    )


def forecast_next_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evening run: predict each machine's cash demand for the day after its last
    data day with the saved forecaster; forecasts are merged into the forecast
    table, replacing rows of the same machine and date."""
    model = saved_forecaster(spark, source_dir)
    feats = features_after(forecast_state(machine_panel(spark, source_dir)), 1)
    scored = forest.score(model, feats).select("atm_number", "forecast_date", "prediction")
    scored = forest.materialize(scored)
    sinks.merge_partitions(
        scored, sinks.job_dir(spark, source_dir, "forecasts"), ["atm_number", "forecast_date"], "forecast_date"
    )
    return scored


def recursive_three_day_forecast(spark: SparkSession, source_dir: str, days: int = 3) -> DataFrame:
    """Forecast each machine's next ``days`` days, feeding each prediction back
    as the next day's history.  Each step scores one row per machine; the
    state is checkpointed between steps so no step is recomputed."""
    model = saved_forecaster(spark, source_dir)
    state = forest.materialize(forecast_state(machine_panel(spark, source_dir)))
    steps = []
    for h in range(1, days + 1):
        scored = forest.score(model, features_after(state, h))
        scored = forest.materialize(
            scored.select(
                "atm_number", "last_date", "history", "prev_transactions", "forecast_date", "prediction"
            ).withColumn("horizon", F.lit(h))
        )
        steps.append(scored.select("atm_number", "horizon", "forecast_date", "prediction"))
        state = scored.select(
            "atm_number",
            "last_date",
            F.concat("history", F.array(F.col("prediction"))).alias("history"),
            "prev_transactions",
        )
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    total = Window.partitionBy("atm_number")
    return out.withColumn("three_day_total", F.sum("prediction").over(total)).withColumn(
        "horizon", F.col("horizon").cast("int")
    )


def model_based_replenishment_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refill alerts from the forest's three-day forecast; breach and
    approaching rows are written to the alert table."""
    fc = recursive_three_day_forecast(spark, source_dir)
    demand = fc.where(F.col("horizon") == 1).select("atm_number", F.col("three_day_total").alias("demand_3d"))
    latest = positions.latest_cash_positions(tables.positions(spark, source_dir))
    j = demand.join(latest.select("atm_number", "headroom"), "atm_number")
    out = j.select(
        "atm_number", "demand_3d", "headroom", positions.alert_status(F.col("demand_3d"), F.col("headroom")).alias("status")
    )
    out = sinks.write_table(out, sinks.job_dir(spark, source_dir, "model_replenishment_status"))
    sinks.write_table(
        out.where(F.col("status").isin("breach", "approaching")),
        sinks.job_dir(spark, source_dir, "model_replenishment_alerts"),
    )
    return out


def plan_cash_deliveries(spark: SparkSession, source_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Evening run: the cash to deliver to each machine that is about to run short; replaces the last plan."""
    scored = None
    if settings == ForestSettings() and not sinks.table_exists(spark, model_path(spark, source_dir, PAST_ONLY_MODEL)):
        # The forecaster to be trained for tonight is also the one that sizes the buffers.
        _, scored = _train_forecaster(spark, source_dir, settings)
    plan = deliveries.delivery_plan(
        model_based_replenishment_alerts(spark, source_dir),
        positions.latest_cash_positions(tables.positions(spark, source_dir)),
        forest.materialize(forest_safety_buffers(spark, source_dir, settings, scored)),
    )
    return sinks.write_table(plan, sinks.job_dir(spark, source_dir, "cash_deliveries"))


def allocate_treasury_cash(spark: SparkSession, source_dir: str, capacity: float | None = None, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Share the treasury's cash among tonight's planned deliveries.

    ``capacity`` defaults to the network capacity that utilisation is measured against.
    """
    plan = plan_cash_deliveries(spark, source_dir, settings)
    if capacity is None:
        capacity = profile.capacity_utilization(machine_panel(spark, source_dir)).agg(F.max("capacity")).first()[0]
    return deliveries.allocate_cash(plan, capacity)


# --- tuning, backtesting and drift-triggered retraining -----------------------------

# Grid of the forest search: trees, depth and smallest splittable node.
TUNING_GRID = [(t, d, m) for t in (100, 200) for d in (8, 12) for m in (2, 5)]


def tune_forest_grid(spark: SparkSession, source_dir: str, grid=TUNING_GRID) -> DataFrame:
    """Grid search on a time-ordered validation split inside the training dates.

    Rows on the training side of the date split are split again by the same
    rule into fit and validation rows; no test row is used.  The point with
    the least validation RMSE is chosen (ties: fewer trees, then smaller
    depth, then smaller min_split).  One deep forest is grown with the most
    trees; the other points are cut from it.
    """
    require_daily_rows(spark, source_dir)
    fm = same_day_feature_matrix(spark, source_dir)
    outer = splits.chronological_split(fm, "transaction_date").where(F.col("split") == "train")
    rows = forest.complete_rows(outer.select("transaction_date", *SAME_DAY_PREDICTORS, SAME_DAY_LABEL), SAME_DAY_PREDICTORS, SAME_DAY_LABEL)
    rows = forest.materialize(rows)
    inner = forest.materialize(
        splits.chronological_split(rows.drop("split", "cutoff"), "transaction_date")
    )
    fit_rows = inner.where(F.col("split") == "train")
    val_rows = inner.where(F.col("split") == "test")

    folder = model_path(spark, source_dir, f"tuning-{sinks.run_id()}")
    results = []
    counts = sorted({trees for trees, _, _ in grid})
    deepest = ForestSettings(max_depth=max(depth for _, depth, _ in grid))
    for trees, model in zip(counts, forest.fit_forests(fit_rows, SAME_DAY_PREDICTORS, SAME_DAY_LABEL, counts, deepest)):
        for depth, min_split in [point[1:] for point in grid if point[0] == trees]:
            smaller = forest.cut_forest(model, f"{folder}/{trees}-{depth}-{min_split}", depth, min_split)
            rmse = forest.error_metrics(forest.score(smaller, val_rows), SAME_DAY_LABEL).first()["rmse"]
            results.append((trees, depth, min_split, rmse))
    sinks.remove_own_folder(spark, folder)
    scores = spark.createDataFrame(results, "num_trees int, max_depth int, min_split int, validation_rmse double")
    w = Window.orderBy(
        F.col("validation_rmse").asc_nulls_last(), F.col("num_trees"), F.col("max_depth"), F.col("min_split")
    )
    return scores.withColumn("chosen", F.row_number().over(w) == 1)


# Percentages of the rows at which the backtest places its forecast origins.
BACKTEST_PERCENTS = (50, 60, 70, 80, 90)


def backtest_origins(past: DataFrame, percents=BACKTEST_PERCENTS) -> list[tuple]:
    """``(percent, origin)`` for each percentage with an origin of its own.

    An origin is the last date up to which at most that part of the rows lies.
    """
    per_date = past.groupBy("date").agg(F.count("*").alias("c"))
    run = per_date.select("date", F.sum("c").over(Window.orderBy("date")).alias("run"), F.sum("c").over(Window.partitionBy()).alias("n"))
    found = run.agg(*[F.max(F.when(F.col("run") * 100 <= F.col("n") * p, F.col("date"))) for p in sorted(percents)]).first()
    origins: list[tuple] = []
    for percent, origin in zip(sorted(percents), found):
        if origin is not None and (not origins or origin > origins[-1][1]):
            origins.append((percent, origin))
    if not origins:
        raise ValueError("no date leaves both earlier and later rows for a backtest")
    return origins


def rolling_origin_backtest(
    spark: SparkSession,
    source_dir: str,
    percents=BACKTEST_PERCENTS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Refit the forecaster at successive origins and score the days after each.

    The model sees rows up to an origin and scores the days up to the next one
    (the last one up to the end of the data) beside the naive forecast.
    """
    past = forest.materialize(past_only_feature_matrix(spark, source_dir).where(F.col(PAST_ONLY_LABEL).isNotNull()))
    origins = backtest_origins(past, percents)
    results = []
    for (percent, origin), following in zip(origins, [*origins[1:], None]):
        train = past.where(F.col("date") <= F.lit(origin))
        test = past.where(F.col("date") > F.lit(origin))
        if following is not None:
            test = test.where(F.col("date") <= F.lit(following[1]))
        model = forest.fit_forest(train, PAST_ONLY_PREDICTORS, PAST_ONLY_LABEL, settings)
        err = F.col(PAST_ONLY_LABEL) - F.col("prediction")
        scored = forest.score(model, test)
        r = scored.agg(
            F.count("*").alias("n"),
            F.avg(F.abs(err)).alias("mae"),
            F.sqrt(F.avg(err * err)).alias("rmse"),
            F.avg(F.abs(F.col(PAST_ONLY_LABEL) - F.col("past_mean_3"))).alias("naive_mae"),
        ).first()
        results.append((percent, origin, train.count(), r["n"], r["mae"], r["rmse"], r["naive_mae"]))
    return spark.createDataFrame(
        results, "train_percent int, origin date, train_rows bigint, scored_rows bigint, mae double, rmse double, naive_mae double"
    )


def retrain_on_macro_drift(spark: SparkSession, source_dir: str, window_end: str = "2024-01-01") -> DataFrame:
    """Refit and replace the saved forecaster when macro inputs drift.

    The drift flags of the clean macro series decide; on drift the forecaster
    is refitted on every labelled past-only row (the freshest data) and saved
    over the previous model.  One row reports the decision.
    """
    flags = policy.macro_drift_flags(cleaning.clean_macro_series(tables.risk(spark, source_dir)), window_end)
    decision = flags.agg(
        F.coalesce(F.max(F.col("retrain").cast("int")), F.lit(0)).alias("retrain"),
        F.count(F.when(F.col("out_of_range") | F.col("inflation_over_limit"), True)).alias("flagged_days"),
    ).first()
    retrain = bool(decision["retrain"])
    train_rows, last_date = 0, None
    if retrain:
        rows = forest.materialize(past_only_feature_matrix(spark, source_dir).where(F.col(PAST_ONLY_LABEL).isNotNull()))
        model = forest.fit_forest(rows, PAST_ONLY_PREDICTORS, PAST_ONLY_LABEL)
        forest.save_model(model, model_path(spark, source_dir, PAST_ONLY_MODEL))
        stats = rows.agg(F.count("*").alias("n"), F.max("date").alias("d")).first()
        train_rows, last_date = stats["n"], stats["d"]
    return spark.createDataFrame(
        [(retrain, int(decision["flagged_days"]), int(train_rows), last_date, retrain)],
        "retrain boolean, flagged_days bigint, train_rows bigint, trained_through date, model_replaced boolean",
    )
