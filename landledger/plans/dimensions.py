"""Loading and maintaining the municipality and class dimensions."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.classes import leaf_class
from landledger.functions.numbers import zero_if_null
from landledger.operators.joins import broadcast_if_small
from landledger.operators.reshape import first_per_key
from landledger.peers import find_anchor_group, build_comparison_groups
from landledger.schemas import CLASS_LEVELS, DIM_CLASS, DIM_MUNICIPALITY, Table
from landledger.sources.warehouse import Transaction
from landledger.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

COMPARISON_GROUPS = Table("comparison_groups")

_GROUP_FLAG_COLUMN = "is_comparison_group"


def deduplicate_municipalities(staged_population_df: DataFrame) -> DataFrame:
    """Deduplicate a population edition by geocode, keeping the first occurrence."""
    deduplicated_df = first_per_key(
        staged_population_df, ["geocode"], ["sheet_id", "row_index"]
    )
    return deduplicated_df.select("geocode", "municipality", "state", "population")


def insert_new_municipalities(
    municipalities_df: DataFrame, txn: Transaction
) -> DataFrame:
    """Insert and return the municipalities with new geocodes. Existing rows are unchanged."""
    if txn.has(DIM_MUNICIPALITY):
        municipalities_df = municipalities_df.join(
            txn.read(DIM_MUNICIPALITY), "geocode", "left_anti"
        )
    txn.append(
        DIM_MUNICIPALITY, municipalities_df.withColumn(_GROUP_FLAG_COLUMN, F.lit(False))
    )
    txn.verify(DIM_MUNICIPALITY)
    return municipalities_df


def upsert_municipalities(municipalities_df: DataFrame, txn: Transaction) -> None:
    """Upsert municipalities, preserving their existing comparison group flags."""
    flags_df = txn.read(DIM_MUNICIPALITY).select("geocode", _GROUP_FLAG_COLUMN)
    txn.upsert(
        DIM_MUNICIPALITY,
        municipalities_df.join(flags_df, "geocode", "left").fillna(
            {_GROUP_FLAG_COLUMN: False}
        ),
    )
    txn.verify(DIM_MUNICIPALITY)


def flag_comparison_group(txn: Transaction, study: Study = DEFAULT_STUDY) -> bool:
    """Flag the study's anchor and its peers without clearing existing flags.

    Returns:
        Whether the anchor was found. If not, a warning is logged and no rows are flagged.
    """
    existing_df = txn.read(DIM_MUNICIPALITY)
    if existing_df.filter(F.col("geocode") == study.anchor).isEmpty():
        log.warning(
            "anchor %d is not in %s; nobody flagged",
            study.anchor,
            DIM_MUNICIPALITY.name,
        )
        return False
    group_df = existing_df.join(
        find_anchor_group(existing_df, study.anchor, study.peer_count), "geocode"
    )
    txn.upsert(DIM_MUNICIPALITY, group_df.withColumn(_GROUP_FLAG_COLUMN, F.lit(True)))
    return True


def write_comparison_groups(txn: Transaction, study: Study = DEFAULT_STUDY) -> None:
    """Rebuild and overwrite all comparison groups from the current municipality dimension."""
    groups_df = build_comparison_groups(txn.read(DIM_MUNICIPALITY), study.peer_count)
    txn.replace(
        COMPARISON_GROUPS, groups_df.withColumnRenamed("geocode", "member_geocode")
    )


def refresh_comparison_groups(
    municipalities_df: DataFrame, txn: Transaction, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Upsert a population edition, rebuild groups and return members that ``joined``/``left``."""
    key_cols = ["anchor_geocode", "member_geocode"]
    if not txn.has(COMPARISON_GROUPS):
        write_comparison_groups(txn, study)
    before_df = txn.read(COMPARISON_GROUPS).select(
        *key_cols, F.lit("left").alias("movement")
    )
    upsert_municipalities(municipalities_df, txn)
    write_comparison_groups(txn, study)
    after_df = txn.read(COMPARISON_GROUPS).select(
        *key_cols, F.lit("joined").alias("movement")
    )
    membership_change = F.when(F.count("*") == 1, F.min("movement")).alias("movement")
    return (
        before_df.unionByName(after_df)
        .groupBy(*key_cols)
        .agg(membership_change)
        .dropna()
    )


def insert_new_classes(
    df: DataFrame, translations_df: DataFrame, txn: Transaction
) -> None:
    """Insert the new classes in ``df``, assigning sequential IDs after the current maximum.

    A class that appears in several hierarchies gets the one that sorts first. IDs are assigned in
    a single task, which processes only one row per new class regardless of the input size.
    """
    hierarchies_df = (
        df.select(*CLASS_LEVELS).distinct().withColumn("class_name_en", leaf_class())
    )
    classes_df = first_per_key(hierarchies_df, ["class_name_en"], CLASS_LEVELS)
    classes_df = classes_df.filter(F.col("class_name_en").isNotNull())
    class_id = F.row_number().over(Window.orderBy("class_name_en"))
    if txn.has(DIM_CLASS):
        existing_df = txn.read(DIM_CLASS)
        classes_df = classes_df.join(existing_df, "class_name_en", "left_anti")
        class_id += existing_df.agg(zero_if_null(F.max("class_id"))).scalar()
    translated_df = classes_df.join(
        broadcast_if_small(translations_df), "class_name_en", "left"
    )
    txn.append(DIM_CLASS, translated_df.withColumn("class_id", class_id))
    txn.verify(DIM_CLASS)
