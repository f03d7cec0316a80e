"""Next-day forecasts of large moves and of the price range.

Both rely on volatility persistence. To avoid look-ahead bias, features use only the current and earlier
closes, and models are trained only on examples whose label was known before the cutoff date.
"""

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, date_add, exp, lit, log, when

from quoteloom.analytics.moves import LARGE_RETURN
from quoteloom.analytics.ticks import (
    daily_asset_window,
    value_at_day_offset,
    read_closes,
    with_returns,
)
from quoteloom.functions.numbers import clamp, finite_or_null, is_positive
from quoteloom.session import truncate_lineage, new_scratch_path

DEFAULT_CUTOFF = date(2025, 1, 22)
CLOSE_COLUMNS = ("high_24h", "low_24h", "price_change_percentage_24h")
FEATURES = [
    "last_range",
    "recent_range",
    "usual_range",
    "last_move",
    "usual_move",
    "usual_return",
]

# Daily moves are clamped to these bounds so that bad prices cannot dominate the fit.
SMALLEST_MOVE = 0.001
TYPICAL_MOVE = 0.04
LARGEST_MOVE = 0.6


def build_daily_examples(closes: DataFrame) -> DataFrame:
    """Build each close's features and, where available, the next-day labels ``moved`` and ``actual_range``."""
    high, low = col("high_24h"), col("low_24h")
    day_range = when(
        is_positive(high) & is_positive(low) & (low <= high), log(high / low)
    )
    magnitudes = {
        "range_size": day_range,
        "move_size": F.abs(finite_or_null("price_change_percentage_24h")) / 100,
        "return_size": F.abs("day_return"),
    }
    clamped_df = with_returns(closes).withColumns(
        {
            name: clamp(magnitude, SMALLEST_MOVE, LARGEST_MOVE)
            for name, magnitude in magnitudes.items()
        }
    )

    def log_rolling_mean(column: str, lookback: int) -> Column:
        """Return the log of the rolling mean, falling back to the asset's mean range to date."""
        rolling_mean = avg(column).over(daily_asset_window().rowsBetween(-lookback, 0))
        mean_range = avg("range_size").over(
            daily_asset_window().rowsBetween(Window.unboundedPreceding, 0)
        )
        return log(coalesce(rolling_mean, mean_range, lit(TYPICAL_MOVE)))

    return clamped_df.select(
        "id",
        "day",
        log_rolling_mean("range_size", 0).alias("last_range"),
        log_rolling_mean("range_size", 2).alias("recent_range"),
        log_rolling_mean("range_size", 29).alias("usual_range"),
        log_rolling_mean("move_size", 0).alias("last_move"),
        log_rolling_mean("move_size", 29).alias("usual_move"),
        log_rolling_mean("return_size", 29).alias("usual_return"),
        (
            F.abs(value_at_day_offset("price", 1) / col("price") - 1) >= LARGE_RETURN
        ).alias("moved"),
        value_at_day_offset(day_range, 1).alias("actual_range"),
    )


def split_train_test(
    examples: DataFrame, label_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split labelled examples into a training set (label known before ``cutoff``) and a test set."""
    labelled_df = truncate_lineage(examples.filter(col(label_col).isNotNull()))
    is_train = date_add("day", 1) < lit(cutoff)
    return labelled_df.filter(is_train), labelled_df.filter(~is_train)


def fit_move_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts ``moved``."""
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    return _fit_pipeline(estimator, examples, col("moved").cast("double"))


def fit_range_model(examples: DataFrame) -> PipelineModel:
    """Fit a linear regression on the log of the range, which targets the median range rather than the mean."""
    estimator = LinearRegression(regParam=0.001, solver="normal")
    return _fit_pipeline(
        estimator, examples, log(clamp("actual_range", SMALLEST_MOVE, LARGEST_MOVE))
    )


def with_move_probability(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``probability`` of a large move on the next day."""
    return examples.withColumn("probability", 1 / (1 + exp(-_linear_predictor(model))))


def with_predicted_range(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_range``, the forecast of the next day's log(high / low)."""
    return examples.withColumn("predicted_range", exp(_linear_predictor(model)))


def _linear_predictor(model: PipelineModel) -> Column:
    """Build the linear predictor as a column expression, to avoid sending the model to the executors."""
    regression = model.stages[-1]
    terms = (
        col(name) * float(weight)
        for name, weight in zip(FEATURES, regression.coefficients.toArray())
    )
    return sum(terms, lit(regression.intercept))


def _fit_pipeline(
    estimator: Estimator, examples: DataFrame, label: Column
) -> PipelineModel:
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), estimator]
    return Pipeline(stages=stages).fit(examples.withColumn("label", label))


def large_move_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_location: str | None = None,
) -> DataFrame:
    """Predict which assets will move by five percent or more on the next day.

    Trains on the days before ``cutoff``, saves the model and returns predictions and actuals for the
    remaining days. If the training set is empty, every probability is 0.5.
    """
    examples = build_daily_examples(read_closes(spark, data_dir, *CLOSE_COLUMNS))
    train_df, test_df = split_train_test(examples, "moved", cutoff)
    if train_df.isEmpty():
        return test_df.select("id", "day", "moved", lit(0.5).alias("probability"))
    model = fit_move_model(train_df)
    model.save(model_location or new_scratch_path(spark, "move-model"))
    return with_move_probability(test_df, model).select(
        "id", "day", "moved", "probability"
    )


def next_day_range_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_location: str | None = None,
) -> DataFrame:
    """Predict each asset's next-day price range as a measure of risk.

    Trains on the days before ``cutoff``, saves the model and returns predictions and actuals for the
    remaining days. If the training set is empty, falls back to the asset's rolling mean range.
    """
    examples = build_daily_examples(read_closes(spark, data_dir, *CLOSE_COLUMNS))
    train_df, test_df = split_train_test(examples, "actual_range", cutoff)
    if train_df.isEmpty():
        return test_df.select(
            "id", "day", "actual_range", exp("usual_range").alias("predicted_range")
        )
    model = fit_range_model(train_df)
    model.save(model_location or new_scratch_path(spark, "range-model"))
    return with_predicted_range(test_df, model).select(
        "id", "day", "actual_range", "predicted_range"
    )
