"""Model scoring as column expressions. All functions are shuffle-free and support streaming DataFrames."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.formatting import format_currency, format_percent
from spendcast.models.leaves import feature_matrix, extract_leaves
from spendcast.models.trees import ModelPair, TreeModel
from spendcast.operators.requests import has_valid_features
from spendcast.schema import FEATURES


def margin(model: TreeModel) -> Column:
    """Return the model's raw margin for the four feature columns, which must hold real numbers."""
    if not model.trees:
        return F.lit(float(model.base_margin))
    leaves = extract_leaves(model)

    @F.arrow_udf("double")
    def tree_margin(*features: pa.Array) -> pa.Array:
        return pa.array(leaves.margins(feature_matrix(features)))

    return tree_margin(*FEATURES)


def prediction(model: TreeModel) -> Column:
    """Return the predicted spend, which may be negative, or the purchase probability."""
    return model.target.from_margin(margin(model))


def with_predictions(df: DataFrame, *models: TreeModel) -> DataFrame:
    """Add ``pred_spend`` or ``pred_prob`` for each model."""
    return df.withColumns(
        {model.target.prediction: prediction(model) for model in models}
    )


def predict_requests(requests: DataFrame, models: ModelPair) -> DataFrame:
    """Add ``status`` and both predictions. Features are used as entered; invalid requests get null predictions."""
    is_valid = has_valid_features()
    return requests.withColumns(
        {
            "status": F.when(is_valid, "ok").otherwise("invalid"),
            **{
                model.target.prediction: F.when(is_valid, prediction(model))
                for model in models
            },
        }
    )


def with_formatted_predictions(predictions: DataFrame) -> DataFrame:
    """Add both predictions as strings formatted for display in the form."""
    return predictions.withColumns(
        {
            "spend_text": format_currency(F.col("pred_spend")),
            "prob_text": format_percent(F.col("pred_prob")),
        }
    )
