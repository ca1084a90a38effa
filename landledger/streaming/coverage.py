"""Streaming job that maintains the latest version of each coverage record."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.classes import leaf_class
from landledger.plans.facts import COVERAGE_KEY
from landledger.plans.updates import latest_version
from landledger.schemas import AREA_TYPE, Table
from landledger.session import run_concurrently
from landledger.sources.warehouse import Transaction
from landledger.streaming.job import StreamJob

LATEST_COVERAGE = Table(
    "latest_coverage",
    {
        "geocode": "bigint",
        "class_name_en": "string",
        "year": "bigint",
        "area_ha": AREA_TYPE,
        "issued_at": "timestamp_ntz",
        "deliveries": "bigint",
    },
    key=COVERAGE_KEY,
    streamed=True,
)
QUARANTINED_LATEST_COVERAGE = replace(
    LATEST_COVERAGE, name="quarantine_latest_coverage"
)


def upsert_latest_coverage(
    updates_df: DataFrame, municipalities_df: DataFrame
) -> StreamJob:
    """Upsert the latest version and delivery count for each key, regardless of arrival order.

    Records for unknown municipalities are upserted into a quarantine table for later promotion.
    """
    latest_df = (
        updates_df.withColumn("class_name_en", leaf_class())
        .groupBy(*COVERAGE_KEY)
        .agg(latest_version().alias("latest"), F.count("*").alias("deliveries"))
        .select(*COVERAGE_KEY, "latest.*", "deliveries")
    )

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        matched_df = batch_df.join(municipalities_df, "geocode", "left_semi")
        unmatched_df = batch_df.join(municipalities_df, "geocode", "left_anti")
        run_concurrently(
            txn.spark,
            lambda: txn.upsert(LATEST_COVERAGE, matched_df),
            lambda: txn.upsert(QUARANTINED_LATEST_COVERAGE, unmatched_df),
        )

    return StreamJob(
        "latest_figures", latest_df, write_batch, LATEST_COVERAGE, aggregated=True
    )
