"""Models fitted on all tickers together."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, col, count, lit, struct, try_divide

from closecast.functions.cleaning import clamp, finite_or_null
from closecast.functions.metrics import mae, mae_and_rmse
from closecast.models.backtest import prediction_error, predict_linear_test_rows
from closecast.models.linear import fit_linear_map_side, linear_prediction
from closecast.operators.samples import Samples
from closecast.settings import LABEL_COLUMN, Settings
from closecast.sources.workspace import stage

# A mistyped next close looks like a 900% gain that no feature predicts. Each leaf holds at least MIN_LEAF_SHARE of the
# training rows, so such an outlier barely affects its leaf's forecast. For small training sets, forecasts are also
# shrunk towards no change, as if the smallest leaf held PRIOR_LEAF_ROWS extra rows with zero change.
MIN_LEAF_SHARE = 0.1
PRIOR_LEAF_ROWS = 500


def compare_with_pooled_linear(samples: Samples) -> DataFrame:
    """Compare each ticker's test errors under its own linear model and under one fitted on all tickers."""
    train_df = samples.series.rows.where("is_train").withColumn("name", lit("pooled"))
    pooled_model = fit_linear_map_side(train_df, [*samples.features, LABEL_COLUMN])
    return (
        predict_linear_test_rows(samples)
        .withColumn(
            "pooled", pooled_model.select(struct("intercept", "slopes")).scalar()
        )
        .withColumn(
            "pred_pooled",
            linear_prediction(samples.features, "pooled.intercept", "pooled.slopes"),
        )
        .groupBy("name")
        .agg(
            count("*").alias("test_rows"),
            mae(col("error")).alias("own_mae"),
            *mae_and_rmse(prediction_error("pred_pooled"), "pooled_"),
        )
    )


def predict_with_pooled_forest(
    samples: Samples, num_trees: int = 20, max_depth: int = 4
) -> DataFrame:
    """Return training and test rows with a positive close, with the `prediction` of one forest across all tickers.

    The forest learns the relative change to the next close from features normalized by the close, so tickers at
    different price levels are comparable. Training rows are weighted equally; those whose change overflows are
    excluded from the fit.
    """
    is_train = col("is_train")
    feature_exprs = _relative_features(samples.settings)
    series = samples.series.where((is_train | col("is_test")) & (col("close") > 0))
    columns = ["name", *series.order, "is_train", "close", LABEL_COLUMN]
    labeled_df = series.rows.withColumns(
        {
            "label": finite_or_null(_relative_change_from_close(LABEL_COLUMN)),
            **feature_exprs,
        }
    )
    staged_df = stage(labeled_df.select(*columns, *feature_exprs, "label"), "pooled")
    assembled_df = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(staged_df)
    train_df = assembled_df.where(is_train & col("label").isNotNull())
    min_leaf_rows = train_df.count() * MIN_LEAF_SHARE
    if not min_leaf_rows:
        return staged_df.select(*columns, col("close").alias("prediction"))
    forest = RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        minWeightFractionPerNode=MIN_LEAF_SHARE,
        seed=samples.settings.seed,
    ).fit(train_df)
    shrunk_change = (
        col("prediction") * min_leaf_rows / (min_leaf_rows + PRIOR_LEAF_ROWS)
    )
    return forest.transform(assembled_df).select(
        *columns, (col("close") * (1 + shrunk_change)).alias("prediction")
    )


def _relative_change_from_close(price_col: str) -> Column:
    return try_divide(price_col, "close") - 1


def _relative_features(settings: Settings) -> dict[str, Column]:
    price_cols = ("open", "high", "low", settings.sma_column)
    return {
        f"relative_{column}": clamp(_relative_change_from_close(column), -1.0, 1.0)
        for column in price_cols
    } | {
        "log_volume": asinh("volume"),
        "strength": col(settings.rsi_column),
    }
