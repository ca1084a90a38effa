"""Urban area forecasts: a trend line per municipality, and one regression trained on them all."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.model import LandModel
from landledger.modelling.linear import LinearModel
from landledger.schemas import Table
from landledger.sources.storage import materialize
from landledger.sources.warehouse import Warehouse
from landledger.study import DECADE

log = logging.getLogger(__name__)

FORECAST_MODEL = Table("urban_forecast_model")
FORECAST_ERRORS = Table("urban_forecast_errors")

FEATURES = ("recent_pace", "earlier_pace")

# A sample whose log growth deviates this much from its median-based pace gets half weight.
_SUSPECT_GAP_THRESHOLD = 0.1


def fit_log_linear_trend(model: LandModel) -> DataFrame:
    """Fit a log-linear trend to each municipality's urban area and extrapolate it by a decade."""
    target_year = model.study.last_year + DECADE
    log_area = F.log("area_ha")
    year_offset = F.col("year") - target_year
    return (
        model.urban_stocks()
        .filter(F.col("area_ha") > 0)
        .groupBy("geocode")
        .agg(
            F.count("*").alias("years_used"),
            F.exp(F.regr_slope(log_area, year_offset)).alias("yearly_factor"),
            F.exp(F.regr_intercept(log_area, year_offset)).alias(
                f"projected_{target_year}_ha"
            ),
        )
        .filter(F.col("years_used") >= 2)
    )


def backtest_forecast(model: LandModel, warehouse: Warehouse) -> DataFrame:
    """Backtest a forecast of the last year, using only data up to a base year a decade earlier.

    A single regression is trained to predict growth in the decade ending at the base year from the
    pace of the two preceding decades. Writes the fitted model, its error and the error of a
    no-change baseline to ``warehouse``.

    Returns:
        ``base_ha``, ``actual_ha`` and ``predicted_ha`` for each municipality that had urban land
        in the base year.
    """
    base_year = model.study.last_year - DECADE
    samples = materialize(
        _build_samples(model, [base_year - DECADE, base_year]), "forecast-cases"
    )

    # Downweight outliers: a blank cell understates a stock, which distorts the growth of any
    # decade that starts or ends in that year.
    growth = F.log(F.col("actual_ha") / F.col("base_ha"))
    weight = 1 / (1 + F.pow((growth - F.col("next_pace")) / _SUSPECT_GAP_THRESHOLD, 4))
    train_df = samples.filter(
        (F.col("base_year") < base_year) & (F.col("actual_ha") > 0)
    )
    estimator = LinearRegression(solver="normal", weightCol="trust", regParam=1e-4)
    fitted = LinearModel.fit(
        estimator, train_df.withColumns({"label": growth, "trust": weight}), FEATURES
    )

    predicted_area = F.col("base_ha") * F.exp(fitted.score())
    forecasts = samples.filter(F.col("base_year") == base_year).select(
        "geocode", "base_ha", "actual_ha", predicted_area.alias("predicted_ha")
    )
    errors = forecasts.agg(
        F.count("*").alias("municipalities"),
        _median_relative_error("predicted_ha").alias("model_error"),
        _median_relative_error("base_ha").alias("no_change_error"),
    )
    with warehouse.transaction() as txn:
        txn.replace_all(
            {FORECAST_MODEL: fitted.to_table(model.spark), FORECAST_ERRORS: errors}
        )
    log.info("median relative errors: %s", txn.read(FORECAST_ERRORS).first().asDict())
    return forecasts


def _build_samples(model: LandModel, base_years: list[int]) -> DataFrame:
    """Build features and the following decade's outcome for each municipality and base year.

    A decade's pace is ten times its median yearly log growth, which is robust to one outlier year.
    """
    log_area = F.log("area_ha")
    yearly_growth = log_area - F.lag(log_area).over(
        Window.partitionBy("geocode").orderBy("year")
    )
    year_offset = F.col("year") - F.col("base_year")

    def compute_pace(end_offset: int) -> Column:
        growth = F.when(
            year_offset.between(end_offset - DECADE + 1, end_offset), F.col("growth")
        )
        return F.coalesce(DECADE * F.median(growth), F.lit(0.0))

    def get_stock(offset: int) -> Column:
        return F.max(F.when(year_offset == offset, F.col("area_ha").cast("double")))

    return (
        model.urban_stocks()
        .withColumn("growth", yearly_growth)
        .withColumn("base_year", F.explode(F.lit(base_years)))
        .groupBy("geocode", "base_year")
        .agg(
            compute_pace(-DECADE).alias("earlier_pace"),
            compute_pace(0).alias("recent_pace"),
            compute_pace(DECADE).alias("next_pace"),
            get_stock(0).alias("base_ha"),
            get_stock(DECADE).alias("actual_ha"),
        )
        .filter(F.col("base_ha") > 0)
    )


def _median_relative_error(forecast_col: str) -> Column:
    return F.percentile_approx(
        F.abs(F.col(forecast_col) - F.col("actual_ha")) / F.col("base_ha"), 0.5
    )
