"""Machine learning models for next-day range, next-day direction and stock styles.

Each is saved as `model` under a new directory, alongside a `scores` table if it is evaluated out of sample.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import daily_symbol_window
from marketlake.operators.ranking import compute_daily_median
from marketlake.operators.regression import fit_least_squares
from marketlake.runtime import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

RANGE_SPANS = (1, 5, 20)
DIRECTION_LAGS = 5
STYLE_FEATURES = ("mean_move", "mean_turnover", "log_size")

# Scale of the tanh applied to excess returns, so that outliers from bad bars cannot dominate the fit.
_TYPICAL_MOVE = 0.03


@dataclass(frozen=True)
class BacktestResult:
    """A model's out-of-sample predictions and evaluation metrics."""

    predictions: DataFrame
    scores: dict[str, float | None]


def forecast_volatility(
    history: DataFrame, split_date: date, model_dir: str
) -> BacktestResult:
    """Forecast each bar's amplitude from its means over the last day, week and month (Corsi's HAR model, 2009).

    One model is fitted to the bars before `split_date` and saved as a table. The scores are the RMSE, from that date
    on, of the forecast and of a naive baseline that repeats the previous amplitude.
    """
    window = daily_symbol_window()
    features = {
        f"mean{span}": F.avg("amplitude").over(window.rowsBetween(-span, -1))
        for span in RANGE_SPANS
    }
    examples = checkpoint(
        history.filter(F.col("amplitude") > 0)
        .withColumns(features | {"number": F.row_number().over(window)})
        .filter(F.col("number") > max(RANGE_SPANS))
        .select("symbol", "date", "amplitude", *features)
    )
    train_df, test_df = _train_test_split(examples, split_date)
    model = _save_and_reload(
        fit_least_squares(train_df, "amplitude", list(features)), f"{model_dir}/model"
    ).first()
    terms = [
        weight * F.col(name) for weight, name in zip(model.coefficients or (), features)
    ]
    predictions = test_df.withColumn(
        "forecast", sum(terms, F.lit(model.intercept).cast("double"))
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("amplitude") - F.col(prediction_col), 2)))

    errors = predictions.agg(
        rmse("forecast").alias("forecast_error"), rmse("mean1").alias("repeat_error")
    )
    scores = _save_and_reload(errors, f"{model_dir}/scores").first()
    log.info(
        "amplitude error from %s on: %s forecast, %s repeating the last",
        split_date,
        *scores,
    )
    return BacktestResult(
        predictions.select("symbol", "date", "amplitude", "forecast"), scores.asDict()
    )


def build_direction_examples(returns: DataFrame) -> DataFrame:
    """Build examples with `label` 1 if the return beat the daily median, and lagged excess returns as `inputs`."""
    returns = checkpoint(returns.select("symbol", "date", "ret"))
    window = daily_symbol_window()
    excess_ret = F.col("ret") - F.col("median")
    lags = F.array(
        *(F.lag("margin", lag).over(window) for lag in range(1, DIRECTION_LAGS + 1))
    )
    return (
        # There is only one median per date, so the table is small enough to broadcast.
        returns.join(F.broadcast(compute_daily_median(returns, "ret")), "date")
        .withColumns(
            {
                "label": (excess_ret > 0).cast("int"),
                "margin": F.tanh(excess_ret / _TYPICAL_MOVE),
            }
        )
        .select("symbol", "date", "label", lags.alias("inputs"))
        .filter(F.get("inputs", DIRECTION_LAGS - 1).isNotNull())
    )


def score_direction(examples: DataFrame, model_dir: str) -> DataFrame:
    """Score the examples with a saved model, returning the `probability` of label 1."""
    scored = LogisticRegressionModel.load(f"{model_dir}/model").transform(
        _with_features(examples, "inputs")
    )
    return scored.select(
        "symbol",
        "date",
        "label",
        vector_to_array("probability")[1].alias("probability"),
    )


def predict_direction(
    returns: DataFrame, split_date: date, model_dir: str
) -> BacktestResult:
    """Train a logistic regression on the examples before `split_date`, save it, and score the remaining examples.

    The `auc` score is the area under the ROC curve on the test set. If the training set does not contain both
    classes, the saved model predicts a constant probability of 0.5.
    """
    examples, labels = checkpoint_with_metrics(
        build_direction_examples(returns),
        earlier=F.collect_set(F.when(F.col("date") < split_date, F.col("label"))),
        later=F.collect_set(F.when(F.col("date") >= split_date, F.col("label"))),
    )
    train_df, test_df = _train_test_split(examples, split_date)
    if len(labels.earlier) < 2:
        log.warning(
            "there are too few examples before %s, so the model is a constant",
            split_date,
        )
        train_df = (
            returns.sparkSession.range(2)
            .toDF("label")
            .withColumn("inputs", F.lit([0.0] * DIRECTION_LAGS))
        )
    LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        _with_features(train_df, "inputs")
    ).save(f"{model_dir}/model")
    predictions = score_direction(test_df, model_dir)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(predictions) if len(labels.later) == 2 else None
    returns.sparkSession.range(1).select(
        F.lit(auc).cast("double").alias("auc")
    ).write.parquet(f"{model_dir}/scores")
    log.info("area under the ROC curve from %s on: %s", split_date, auc)
    return BacktestResult(predictions, {"auc": auc})


def fit_style_clusters(
    returns: DataFrame,
    model_dir: str,
    num_clusters: int = 5,
    min_days: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster stocks with k-means on their standardized volatility, turnover and size.

    Returns each stock's features, `style` and `distance` from its centroid. The saved table holds each style's
    centroid (`centre`) along with the `means` and standard deviations (`spreads`) used to standardize the features.
    """
    stocks, stats = checkpoint_with_metrics(
        _extract_style_features(returns).filter(F.col("days") >= min_days),
        stocks=F.count("*"),
        means=F.array(*map(F.avg, STYLE_FEATURES)),
        spreads=F.array(*map(F.stddev_pop, STYLE_FEATURES)),
    )
    standardized = [
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(STYLE_FEATURES, stats.means, stats.spreads)
    ]
    points = _with_features(stocks.withColumn("point", F.array(*standardized)), "point")
    if stats.stocks:
        clustered = (
            KMeans(
                k=num_clusters, seed=seed, maxIter=50, tol=1e-2, predictionCol="style"
            )
            .fit(points)
            .transform(points)
        )
    else:
        clustered = points.withColumn("style", F.lit(0))

    dims = range(len(STYLE_FEATURES))
    centroids = clustered.groupBy("style").agg(
        F.array(*(F.avg(F.get("point", dim)) for dim in dims)).alias("centre"),
        F.lit(stats.means).cast("array<double>").alias("means"),
        F.lit(stats.spreads).cast("array<double>").alias("spreads"),
    )
    distance = F.sqrt(
        sum(F.pow(F.get("point", dim) - F.get("centre", dim), 2) for dim in dims)
    )
    with_centroids = clustered.join(
        F.broadcast(_save_and_reload(centroids, f"{model_dir}/model")), "style"
    )
    return with_centroids.select(
        "symbol", *STYLE_FEATURES, "style", distance.alias("distance")
    )


def _extract_style_features(returns: DataFrame) -> DataFrame:
    by_symbol = returns.filter(F.col("weight") > 0).groupBy("symbol")
    return by_symbol.agg(
        F.avg(F.abs("ret")).alias("mean_move"),
        F.avg("turnover").alias("mean_turnover"),
        F.ln(F.avg("weight")).alias("log_size"),
        F.count("*").alias("days"),
    )


def _train_test_split(
    examples: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    return examples.filter(F.col("date") < split_date), examples.filter(
        F.col("date") >= split_date
    )


def _with_features(df: DataFrame, array_col: str) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(array_col)))


def _save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory and read it back, so that later steps use the saved data."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
