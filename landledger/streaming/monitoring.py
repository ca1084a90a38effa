"""Streaming jobs that monitor data collection: alerts, progress and daily intake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.numbers import zero_if_null
from landledger.functions.periods import is_decade
from landledger.operators.joins import lookup_join
from landledger.quality.expectations import bound_violation, get_territory_bounds
from landledger.schemas import AREA_TYPE, Table
from landledger.sources.exports import EXPORT_KEY
from landledger.sources.warehouse import Transaction
from landledger.streaming.job import StreamJob, deduplicate_stream
from landledger.study import DEFAULT_STUDY, Study

LATE_AFTER_HOURS = 24

OPEN_ALERTS = Table(
    "open_area_alerts",
    {
        "export_id": "bigint",
        "geocode": "bigint",
        "period": "string",
        "total_ha": AREA_TYPE,
        "low_ha": AREA_TYPE,
        "high_ha": AREA_TYPE,
        "alert": "string",
    },
    optional=("low_ha", "high_ha"),
    key=EXPORT_KEY,
    streamed=True,
)

PROGRESS = Table(
    "collection_progress",
    {
        "geocode": "bigint",
        "decades": "bigint",
        "exports": "bigint",
        "started_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
    },
    optional=("completed_at",),
    key=("geocode",),
    streamed=True,
)

DAILY_INTAKE = Table(
    "daily_intake",
    {
        "export_day": "date",
        "state": "string",
        "row_count": "bigint",
        "late_rows": "bigint",
        "area_ha": AREA_TYPE,
    },
    key=("export_day", "state"),
    streamed=True,
)


def monitor_export_areas(
    transitions_df: DataFrame, expectations_df: DataFrame
) -> StreamJob:
    """Maintain an alert for each export whose total area is outside its city's territory bounds.

    Each batch revalidates the exports it updates, so late-arriving rows can clear an alert.
    """
    totals_df = transitions_df.groupBy(*EXPORT_KEY).agg(
        zero_if_null(F.sum("area_ha")).alias("total_ha")
    )

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        with_bounds_df = lookup_join(
            batch_df, get_territory_bounds(expectations_df), ["geocode"]
        )
        alerts_df = with_bounds_df.withColumn(
            "alert", bound_violation(F.col("total_ha"))
        ).dropna(subset="alert")
        txn.upsert(OPEN_ALERTS, alerts_df, instead_of=batch_df.select(*EXPORT_KEY))

    return StreamJob(
        "area_alerts", totals_df, write_batch, OPEN_ALERTS, aggregated=True
    )


def track_collection_progress(
    transitions_df: DataFrame, study: Study = DEFAULT_STUDY
) -> StreamJob:
    """Track each city's decade and export counts and its collection start and completion times.

    Exports are counted from a separate deduplicated stream, so the aggregation state per city has
    a fixed size regardless of the number of exports.
    """
    decade_rows_df = transitions_df.filter(is_decade(study))
    arrivals_df = decade_rows_df.select("geocode", "period", "loaded_at")
    distinct_exports_df = deduplicate_stream(
        decade_rows_df.select("geocode", "export_id")
    )
    first_arrival_cols = (
        F.min(F.when(F.col("period") == decade, F.col("loaded_at")))
        for decade in study.decades
    )
    is_complete = F.size("firsts") == len(study.decades)
    progress_df = (
        arrivals_df.unionByName(distinct_exports_df, allowMissingColumns=True)
        .groupBy("geocode")
        .agg(
            F.count("export_id").alias("exports"),
            F.array(*first_arrival_cols).alias("firsts"),
        )
        .withColumn("firsts", F.array_compact("firsts"))
        .select(
            "geocode",
            F.size("firsts").alias("decades"),
            "exports",
            F.array_min("firsts").alias("started_at"),
            F.when(is_complete, F.array_max("firsts")).alias("completed_at"),
        )
    )

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.upsert(PROGRESS, batch_df)

    return StreamJob(
        "collection_progress", progress_df, write_batch, PROGRESS, aggregated=True
    )


def aggregate_daily_intake(
    transitions_df: DataFrame, municipalities_df: DataFrame
) -> StreamJob:
    """Aggregate rows by export date and state. Late-arriving rows count toward their export date.

    Running totals are kept in the target table, which has only one row per day and state. This
    lets each batch be pre-aggregated by city before the join that looks up its state, whereas a
    streaming aggregation would have to join every input row.
    """
    key = DAILY_INTAKE.key
    measures = ["row_count", "late_rows", "area_ha"]
    is_late = F.expr(f"loaded_at > exported_at + INTERVAL {LATE_AFTER_HOURS} HOURS")

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_totals_df = (
            batch_df.groupBy(
                F.col("exported_at").cast("date").alias("export_day"), "geocode"
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_late).alias("late_rows"),
                zero_if_null(F.sum("area_ha")).alias("area_ha"),
            )
            .join(municipalities_df, "geocode")
            .select(*key, *measures)
        )
        grouped = txn.read(DAILY_INTAKE).unionByName(batch_totals_df).groupBy(*key)
        txn.replace(DAILY_INTAKE, grouped.sum(*measures).toDF(*key, *measures))

    stream_df = transitions_df.select("geocode", "area_ha", "exported_at", "loaded_at")
    return StreamJob("daily_intake", stream_df, write_batch, DAILY_INTAKE)
