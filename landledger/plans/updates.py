"""Incremental loads of coverage updates into the fact table, by strict append or upsert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.classes import leaf_class
from landledger.functions.numbers import zero_if_null
from landledger.model import read_named_coverage_facts
from landledger.operators.joins import lookup_join, split_by_bloom_filter
from landledger.plans.dimensions import insert_new_classes
from landledger.plans.facts import COVERAGE_VERSIONS, COVERAGE_KEY, with_class_ids
from landledger.schemas import (
    AREA_TYPE,
    CLASS_LEVELS,
    DIM_MUNICIPALITY,
    FACT_COVERAGE,
    Table,
)
from landledger.session import run_concurrently
from landledger.sources.warehouse import Snapshot, Transaction

BATCH_KEY = ("geocode", "year")

BATCH_STATUSES = Table("coverage_batch_verdicts")
COVERAGE_CHANGES = Table("coverage_changes")
QUARANTINED_BATCHES = Table("quarantine_coverage_batches", slice_key=BATCH_KEY)
QUARANTINED_UPDATES = Table(
    "quarantine_coverage_updates", slice_key=(*COVERAGE_KEY, "issued_at")
)


def append_coverage(
    updates: DataFrame, translations: DataFrame, draft: Transaction
) -> None:
    """Append or quarantine each city-year batch of updates as a whole.

    A batch is rejected if its geocode is unknown, any of its keys already exists, or it contains a
    duplicate class. Existing facts are never overwritten. New classes in accepted batches are
    inserted into the class dimension. See `build_batch_report` for the status of each batch.
    """
    keyed_updates = updates.withColumn("class_name_en", leaf_class())
    draft.replace(BATCH_STATUSES, _validate_batches(keyed_updates, draft))
    with_status = lookup_join(
        keyed_updates, draft.read(BATCH_STATUSES).drop("offered_rows"), BATCH_KEY
    )
    is_accepted = F.col("status") == "appended"

    def append_accepted() -> None:
        insert_new_classes(with_status.filter(is_accepted), translations, draft)
        draft.append(
            FACT_COVERAGE, with_class_ids(with_status.filter(is_accepted), draft)
        )
        draft.append(COVERAGE_VERSIONS, with_status.filter(is_accepted))

    rejected = with_status.filter(~is_accepted)
    run_concurrently(
        draft.spark,
        append_accepted,
        lambda: draft.upsert(QUARANTINED_BATCHES, rejected),
    )


def _with_previous_area(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add each key's stored area as ``previous_ha``, or null if the key is new.

    The facts are prefiltered because an outer join alone would shuffle the whole fact table, even
    for a small input.
    """
    join_key = list(COVERAGE_KEY)
    candidates, _ = split_by_bloom_filter(
        read_named_coverage_facts(snapshot), df, join_key
    )
    existing = candidates.join(df, join_key, "left_semi")
    return df.join(
        existing.withColumnRenamed("area_ha", "previous_ha"), join_key, "left"
    )


def _validate_batches(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    key_counts = df.groupBy(*COVERAGE_KEY).agg(F.count("*").alias("copies"))
    known_geocodes = snapshot.read(DIM_MUNICIPALITY).select(
        "geocode", F.lit(True).alias("is_known")
    )
    status = (
        F.when(F.col("is_known").isNull(), "unknown_geocode")
        .when(F.col("has_stored"), "key_exists")
        .when(F.col("has_repeats"), "repeated_key")
        .otherwise("appended")
    )
    return (
        _with_previous_area(key_counts, snapshot)
        .groupBy(*BATCH_KEY)
        .agg(
            F.sum("copies").alias("offered_rows"),
            (F.count("previous_ha") > 0).alias("has_stored"),
            (F.max("copies") > 1).alias("has_repeats"),
        )
        .join(known_geocodes, "geocode", "left")
        .select(*BATCH_KEY, "offered_rows", status.alias("status"))
    )


def build_batch_report(snapshot: Snapshot) -> DataFrame:
    """Return the last append's batch statuses, with the ``stored_rows`` count per city and year."""
    stored_counts = (
        snapshot.read(FACT_COVERAGE)
        .groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("stored_rows"))
    )
    report = snapshot.read(BATCH_STATUSES).join(stored_counts, list(BATCH_KEY), "left")
    return report.withColumn("stored_rows", zero_if_null("stored_rows"))


def latest_version(*extra_columns: str) -> Column:
    """Return an aggregate that selects the latest issued version, breaking ties by larger area."""
    return F.max(F.struct("issued_at", "area_ha", *extra_columns))


def upsert_coverage(
    updates: DataFrame, translations: DataFrame, draft: Transaction
) -> None:
    """Upsert the latest version of each record into the coverage facts.

    Versions older than the stored one are ignored, so updates can arrive out of order and across
    any number of calls. Updates with unknown geocodes are quarantined, and new classes are inserted
    into the class dimension. See `build_change_report` for the resulting changes.
    """
    keyed_updates = updates.withColumn("class_name_en", leaf_class())
    known_geocodes = draft.read(DIM_MUNICIPALITY).select("geocode")
    latest = (
        keyed_updates.groupBy(*COVERAGE_KEY)
        .agg(latest_version(*CLASS_LEVELS).alias("latest"))
        .select(*COVERAGE_KEY, "latest.*")
        .join(known_geocodes, "geocode", "left_semi")
    )
    if draft.has(COVERAGE_VERSIONS):
        version = F.struct("issued_at", F.col("area_ha").cast(AREA_TYPE))
        stored_versions = draft.read(COVERAGE_VERSIONS).select(
            *COVERAGE_KEY, version.alias("stored")
        )
        is_current = F.col("stored").isNull() | (version >= F.col("stored"))
        latest = (
            latest.join(stored_versions, list(COVERAGE_KEY), "left")
            .filter(is_current)
            .drop("stored")
        )

    def upsert_latest() -> None:
        draft.replace(COVERAGE_CHANGES, _with_previous_area(latest, draft))
        changes = draft.read(COVERAGE_CHANGES)
        insert_new_classes(changes, translations, draft)
        draft.upsert(FACT_COVERAGE, with_class_ids(changes, draft))
        draft.upsert(COVERAGE_VERSIONS, changes)

    unmatched = lookup_join(keyed_updates, known_geocodes, ["geocode"], "left_anti")
    run_concurrently(
        draft.spark, upsert_latest, lambda: draft.upsert(QUARANTINED_UPDATES, unmatched)
    )


def build_change_report(snapshot: Snapshot) -> DataFrame:
    """Return every coverage fact with its ``action`` and ``previous_ha`` from the last upsert."""
    action = (
        F.when(F.col("previous_ha").isNull(), "inserted")
        .otherwise("updated")
        .alias("action")
    )
    changes = snapshot.read(COVERAGE_CHANGES).select(
        *COVERAGE_KEY, "previous_ha", action
    )
    previous_area = F.when(F.col("action").isNull(), F.col("area_ha")).otherwise(
        F.col("previous_ha")
    )
    return (
        read_named_coverage_facts(snapshot)
        .join(changes, list(COVERAGE_KEY), "left")
        .withColumn("previous_ha", previous_area)
        .fillna({"action": "kept"})
    )
