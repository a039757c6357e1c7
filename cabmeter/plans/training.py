"""Training jobs: ordered training rows, splits, the duration models, their
comparison, and the training job that saves a model for scoring.

Model summaries are Spark aggregates over the scored validation rows; only
fitted parameters (trees, coefficients, per-round errors) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.functions.speed import log1p_duration
from cabmeter.models.duration import FittedModel, fit_boosted, fit_forest, fit_linear
from cabmeter.operators import clean, features, metrics, split
from cabmeter.operators.select import numeric_columns
from cabmeter.plans import sql_fragments as q
from cabmeter.plans.store import STORE_COLUMNS, build_feature_store, feature_rows, load_features
from cabmeter.schema import CALENDAR_COLUMNS, LABEL, MODEL_INPUTS
from cabmeter.session import scratch_path
from cabmeter.sources.tables import taxi_trips

PRED = "pred_trip_duration"


# Time order of training rows: pickup time, then id and arrival, then every other
# column, so that only identical rows tie.
TIE_BREAKS = ("id", "received_at", *[c for c in STORE_COLUMNS if c not in ("pickup_datetime", "id", "received_at")])


def ordered_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.prepare_training_rows(feature_rows(taxi_trips(spark, data_dir)), tie_breaks=TIE_BREAKS)


def prepare_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = ordered_training_rows(spark, data_dir)
    first = ["row_index", "id", "pickup_datetime", "received_at", "trip_duration"]
    return df.select(*first, *[c for c in df.columns if c not in first])


def time_split(spark: SparkSession, data_dir: str, val_fraction: float = 0.2) -> DataFrame:
    ordered = ordered_training_rows(spark, data_dir)
    out = split.time_split(ordered, val_fraction)
    return out.select("row_index", "id", "pickup_datetime", "trip_duration", "split")


def random_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    rows = clean.drop_missing_label(feature_rows(taxi_trips(spark, data_dir)))
    out = split.random_split(rows, test_size, seed)
    return out.select("id", "received_at", "trip_duration", "split")


def model_rows(trips: DataFrame) -> DataFrame:
    """Rows the exploration models use: below the upper fence, all features, plausible speed."""
    return features.with_all_features(clean.remove_upper_outliers(trips))


def parts(labelled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The training rows of a split, its validation rows, and both with a column ``trains``."""
    trains = F.col("split") == "train"
    return labelled.where(trains), labelled.where(~trains), labelled.withColumn("trains", trains)


def shared_parts(trips: DataFrame, test_size: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ``parts`` of one seeded split of the model rows, written once so every model sees the same rows."""
    return parts(split.random_split(model_rows(trips).select(*MODEL_INPUTS, LABEL), test_size, seed))


def shared_split(trips: DataFrame, test_size: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The training and validation rows of ``shared_parts``."""
    return shared_parts(trips, test_size, seed)[:2]


def _summary(name: str, model: FittedModel, train: DataFrame, valid: DataFrame, log_target: bool = False) -> DataFrame:
    scored = model.predict(valid)
    y = F.col(LABEL).cast("double")
    p = F.expm1(F.col(PRED)) if log_target else F.col(PRED)
    n_train = train.agg(F.count(F.lit(1))).scalar()
    cols = [
        F.lit(name).alias("model"),
        n_train.alias("n_train"),
        F.count(F.lit(1)).alias("n_validate"),
    ]
    if log_target:
        cols += [metrics.rmse(F.col("_ly"), F.col(PRED)).alias("log_rmse"), metrics.mae(F.col("_ly"), F.col(PRED)).alias("log_mae")]
        scored = scored.withColumn("_ly", log1p_duration(LABEL))
    cols += [metrics.rmse(y, p).alias("rmse"), metrics.mae(y, p).alias("mae"), metrics.r2(y, p).alias("r2")]
    return scored.agg(*cols)


def _fit_linear(train: DataFrame) -> FittedModel:
    return fit_linear(train, MODEL_INPUTS, LABEL, PRED)


def _fit_forest(train: DataFrame, max_depth: int = 10, num_trees: int = 200) -> FittedModel:
    return fit_forest(train, MODEL_INPUTS, LABEL, PRED, num_trees=num_trees, max_depth=max_depth)


def _fit_boosted_log(train: DataFrame, valid: DataFrame, both: DataFrame, max_rounds: int = 2000) -> FittedModel:
    log_train, log_valid, log_both = (rows.withColumn("_log_label", log1p_duration(LABEL)) for rows in (train, valid, both))
    return fit_boosted(
        log_train,
        log_valid,
        MODEL_INPUTS,
        "_log_label",
        PRED,
        max_rounds=max_rounds,
        learning_rate=0.05,
        max_depth=6,
        patience=50,
        subsample=0.8,
        feature_fraction=0.8,
        categorical=CALENDAR_COLUMNS,
        seed=42,
        both=log_both,
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    train, valid = shared_split(taxi_trips(spark, data_dir))
    return _summary("linear_regression", _fit_linear(train), train, valid)


def random_forest(spark: SparkSession, data_dir: str, max_depth: int = 10, save_to: str | None = None) -> DataFrame:
    train, valid = shared_split(taxi_trips(spark, data_dir))
    model = _fit_forest(train, max_depth)
    model.model.write().save(save_to or scratch_path(spark, "random-forest"))
    return _summary("random_forest", model, train, valid).drop("r2")


def feature_importance(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Impurity importance of each input in the forest, ranked (ties by name)."""
    train, _ = shared_split(taxi_trips(spark, data_dir))
    model = _fit_forest(train, max_depth)
    rows = list(zip(MODEL_INPUTS, model.info["importances"]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def boosted_trees(spark: SparkSession, data_dir: str, max_rounds: int = 1000) -> DataFrame:
    train, valid, both = shared_parts(taxi_trips(spark, data_dir))
    model = fit_boosted(train, valid, MODEL_INPUTS, LABEL, PRED, max_rounds=max_rounds, learning_rate=0.1, max_depth=5, both=both)
    out = _summary("boosted_trees", model, train, valid)
    return out.select("model", "n_train", "n_validate", F.lit(model.info["best_round"]).alias("best_round"), "rmse")


def boosted_trees_log(spark: SparkSession, data_dir: str, max_rounds: int = 2000) -> DataFrame:
    train, valid, both = shared_parts(taxi_trips(spark, data_dir))
    model = _fit_boosted_log(train, valid, both, max_rounds)
    out = _summary("boosted_trees_log", model, train, valid, log_target=True)
    return out.select(
        "model", "n_train", "n_validate", F.lit(model.info["best_round"]).alias("best_round"),
        "log_rmse", "log_mae", "rmse", "mae", "r2",
    )


def learning_curve(spark: SparkSession, data_dir: str, max_rounds: int = 2000) -> DataFrame:
    """Per-round training and validation RMSE (log space) of the log-target model."""
    train, valid, both = shared_parts(taxi_trips(spark, data_dir))
    model = _fit_boosted_log(train, valid, both, max_rounds)
    best = model.info["best_round"]
    rows = [(r, tr, va, r == best) for r, tr, va in model.info["curve"]]
    return spark.createDataFrame(rows, "round int, train_rmse double, valid_rmse double, is_best boolean")


def model_comparison(spark: SparkSession, data_dir: str, max_depth: int = 10, max_rounds: int = 2000) -> DataFrame:
    """Linear, forest and log-target boosted models on one shared split."""
    train, valid, both = shared_parts(taxi_trips(spark, data_dir))
    rows = [
        _summary("linear_regression", _fit_linear(train), train, valid),
        _summary("random_forest", _fit_forest(train, max_depth), train, valid),
        _summary("boosted_trees_log", _fit_boosted_log(train, valid, both, max_rounds), train, valid, log_target=True),
    ]
    out = rows[0].select("model", "n_validate", "rmse", "mae", "r2")
    for p in rows[1:]:
        out = out.unionByName(p.select("model", "n_validate", "rmse", "mae", "r2"))
    return out


def training_inputs(df: DataFrame, label: str = LABEL) -> list[str]:
    """Every numeric column except the label and those known only once the trip has ended."""
    skip = {label, LABEL, "duration_hours", "average_speed", "log_duration"}
    return [c for c in numeric_columns(df) if c not in skip]


def train_model(
    spark: SparkSession,
    store: str,
    model_path: str,
    start=None,
    end=None,
    time_based: bool = False,
    val_fraction: float = 0.2,
    n_estimators: int = 1000,
    learning_rate: float = 0.1,
    num_leaves: int = 31,
    patience: int = 50,
    seed: int = 42,
    overwrite: bool = False,
    label: str = LABEL,
) -> tuple[FittedModel, DataFrame]:
    """Training job over a feature store: load a date range, order, split, fit
    boosted trees with early stopping, save the model, and summarise the run.

    An existing model at ``model_path`` is replaced only with ``overwrite``. The
    model learns the column ``label`` and predicts it as ``pred_<label>``."""
    rows = load_features(spark, store, start, end).where(F.col(label).isNotNull())
    inputs, prediction = training_inputs(rows, label), f"pred_{label}"
    if time_based:
        labelled = split.time_split(split.prepare_training_rows(rows, label, tie_breaks=TIE_BREAKS), val_fraction)
    else:
        labelled = split.random_split(rows, val_fraction, seed, keep=[*inputs, label])
    train, valid, both = parts(labelled)
    depth = max(1, (num_leaves - 1).bit_length())
    model = fit_boosted(
        train, valid, inputs, label, prediction, max_rounds=n_estimators, learning_rate=learning_rate,
        max_depth=depth, patience=patience, seed=seed, both=both,
    )
    writer = model.model.write()
    (writer.overwrite() if overwrite else writer).save(model_path)
    scored = model.predict(valid)
    summary = scored.agg(
        F.lit("boosted_trees").alias("model"),
        F.lit(label).alias("label_col"),
        labelled.agg(F.count(F.lit(1))).scalar().alias("nrows"),
        F.lit(len(inputs)).cast("int").alias("num_features"),
        F.lit(n_estimators).cast("int").alias("n_estimators"),
        F.lit(float(learning_rate)).alias("learning_rate"),
        F.lit(num_leaves).cast("int").alias("num_leaves"),
        metrics.rmse(label, prediction).alias("rmse"),
    )
    return model, summary


def trained_model_path(spark: SparkSession, data_dir: str, label: str = LABEL) -> tuple[str, DataFrame]:
    """Build a feature store from ``taxi_trips``, train on it, and return the saved model path and run summary."""
    root = scratch_path(spark, "training")
    store = build_feature_store(taxi_trips(spark, data_dir), f"{root}/store")["features"]
    model_path = f"{root}/model"
    _, summary = train_model(spark, store, model_path, label=label)
    summary.write.parquet(f"{root}/runs")
    return model_path, spark.read.parquet(f"{root}/runs")


def train_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained_model_path(spark, data_dir)[1].drop("label_col")


def train_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job with average speed in km/h as its label."""
    return trained_model_path(spark, data_dir, "average_speed")[1].select("model", "label_col", "nrows", "num_features", "rmse")


# Reference SQL (DuckDB) for the ordered rows and the time split.
_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ("pickup_datetime", *TIE_BREAKS))
_FIRST = ["row_index", "id", "pickup_datetime", "received_at", "trip_duration"]

PREPARE_TRAINING_ROWS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) - 1 AS BIGINT) AS row_index,
  id, pickup_datetime, received_at, trip_duration,
  {', '.join(c for c in STORE_COLUMNS if c not in _FIRST)}
FROM {q.FEATURE_STORE_ROWS} WHERE trip_duration IS NOT NULL"""

TIME_SPLIT_SQL = f"""SELECT row_index, id, pickup_datetime, trip_duration,
  CASE WHEN row_index < floor(count(*) OVER () * (1 - 0.2)) THEN 'train' ELSE 'validate' END AS split
FROM ({PREPARE_TRAINING_ROWS_SQL})"""
