"""Predict which municipalities will convert more than half of their new urban land from pasture."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.classes import is_from_pasture, is_new_urban
from landledger.functions.numbers import zero_if_null, ratio, sum_if
from landledger.functions.periods import is_decade
from landledger.model import LandModel
from landledger.modelling.linear import LinearModel
from landledger.schemas import Table
from landledger.sources.storage import materialize
from landledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PASTURE_LED_MODEL = Table("pasture_led_model")
PASTURE_LED_QUALITY = Table("pasture_led_quality")

FEATURES = ("has_history", "mean_share", "latest_share")


def backtest_pasture_led(model: LandModel, warehouse: Warehouse) -> DataFrame:
    """Predict the last decade with a logistic regression trained only on earlier decades.

    Writes the fitted model and its evaluation metrics for the last decade to ``warehouse``.

    Returns:
        The actual ``pasture_led`` label and its predicted ``probability``, for each municipality
        with new urban land.
    """
    first_decade = model.study.decades[0]
    last_decade = model.study.decades[-1]
    examples = materialize(_build_examples(model), "pasture-cases")
    # The first decade has no history by definition, so its features are uninformative.
    history = examples.filter(~F.col("period").isin(first_decade, last_decade))
    train_df = history.withColumn("label", F.col("pasture_led").cast("double"))
    fitted = LinearModel.fit(LogisticRegression(regParam=0.01), train_df, FEATURES)

    probability = 1 / (1 + F.exp(-fitted.score()))
    predictions = examples.filter(F.col("period") == last_decade).select(
        "geocode", "pasture_led", probability.alias("probability")
    )
    results = {
        PASTURE_LED_MODEL: fitted.to_table(model.spark),
        PASTURE_LED_QUALITY: _evaluate_predictions(predictions),
    }
    with warehouse.transaction() as txn:
        txn.replace_all(results)
    log.info(
        "quality on %s: %s", last_decade, txn.read(PASTURE_LED_QUALITY).first().asDict()
    )
    return predictions


def _build_examples(model: LandModel) -> DataFrame:
    """Build a label and lagged features for each municipality and decade with new urban land."""
    study = model.study
    aggregations = [
        zero_if_null(sum_if(is_from_pasture(study))).alias("pasture_ha"),
        F.sum("area_ha").alias("total_ha"),
    ]
    pasture_share = ratio(F.col("pasture_ha"), F.col("total_ha"))
    period_window = Window.partitionBy("geocode").orderBy("period")
    history_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        model.flows(is_new_urban(study) & is_decade(study), ["period"], aggregations)
        .filter(F.col("total_ha") > 0)
        .select(
            "geocode",
            "period",
            (2 * F.col("pasture_ha") > F.col("total_ha")).alias("pasture_led"),
            (F.count("*").over(history_window) > 0).cast("double").alias("has_history"),
            zero_if_null(F.avg(pasture_share).over(history_window)).alias("mean_share"),
            zero_if_null(F.last(pasture_share).over(history_window)).alias(
                "latest_share"
            ),
        )
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the Brier score and, if both labels occur, the area under the ROC curve."""
    labelled = predictions.withColumn("label", F.col("pasture_led").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("municipalities"),
        F.count_if("pasture_led").alias("pasture_led"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("brier_score"),
    )
