"""Loading the two fact tables. Every input row is either loaded or quarantined."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.classes import leaf_class
from landledger.operators.joins import broadcast_if_small, lookup_join
from landledger.operators.reshape import sum_years, unpivot_years
from landledger.schemas import (
    AREA_TYPE,
    DIM_CLASS,
    DIM_MUNICIPALITY,
    FACT_COVERAGE,
    FACT_TRANSITION,
    Table,
)
from landledger.session import run_concurrently
from landledger.sources.storage import materialize
from landledger.sources.warehouse import Snapshot, Transaction
from landledger.study import DEFAULT_STUDY, Study

QUARANTINED_COVERAGE = Table("quarantine_coverage")
QUARANTINED_TRANSITIONS = Table("quarantine_transitions")

# Tracks the version of each coverage fact that came from an update rather than from the sheets.
COVERAGE_KEY = ("geocode", "class_name_en", "year")
COVERAGE_VERSIONS = Table(
    "coverage_versions",
    {
        "geocode": "bigint",
        "class_name_en": "string",
        "year": "bigint",
        "issued_at": "timestamp_ntz",
        "area_ha": AREA_TYPE,
    },
    key=COVERAGE_KEY,
)


def with_class_ids(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``class_id`` by joining on ``class_name_en``, dropping rows with no matching class."""
    class_ids_df = snapshot.read(DIM_CLASS).select("class_id", "class_name_en")
    return df.join(broadcast_if_small(class_ids_df), "class_name_en")


def load_coverage_facts(staged_df: DataFrame, txn: Transaction) -> None:
    """Overwrite the coverage facts from long-format staging rows."""
    coverage_df = staged_df.withColumn("class_name_en", leaf_class())
    totals_df = _sum_by_key(with_class_ids(coverage_df, txn), FACT_COVERAGE)
    _write_coverage(_filter_known_municipalities(totals_df, txn), coverage_df, txn)


def load_coverage_facts_from_sheet(
    sheet_df: DataFrame, txn: Transaction, study: Study = DEFAULT_STUDY
) -> None:
    """Overwrite the coverage facts from a wide-format sheet, aggregating before unpivoting."""
    coverage_df = sheet_df.withColumn("class_name_en", leaf_class())
    totals_df = sum_years(
        with_class_ids(coverage_df, txn), ["geocode", "class_id"], study.years
    )
    _write_coverage(
        unpivot_years(_filter_known_municipalities(totals_df, txn), study.years),
        coverage_df,
        txn,
    )


def load_transition_facts(
    transitions_df: DataFrame,
    txn: Transaction,
    replace_keys_df: DataFrame | None = None,
) -> None:
    """Overwrite the transition facts, resolving both Portuguese labels to class IDs.

    If ``replace_keys_df`` is given, only facts matching its (geocode, period) pairs are replaced.
    """
    labels_df = broadcast_if_small(
        txn.read(DIM_CLASS).select("class_id", "class_name_pt")
    )
    with_origin_df = transitions_df.join(
        labels_df.toDF("class_id_from", "class_from"), "class_from", "left"
    )
    resolved_df = with_origin_df.join(
        labels_df.toDF("class_id_to", "class_to"), "class_to", "left"
    )
    required_cols = {
        "class_id_from": "unknown_origin",
        "class_id_to": "unknown_destination",
        "area_ha": "no_area",
    }
    facts_df = _filter_known_municipalities(
        _sum_by_key(resolved_df.dropna(subset=list(required_cols)), FACT_TRANSITION),
        txn,
    )
    write = (
        txn.replace
        if replace_keys_df is None
        else partial(txn.upsert, instead_of=replace_keys_df)
    )

    def write_facts() -> None:
        write(FACT_TRANSITION, facts_df)
        txn.verify(FACT_TRANSITION)

    def write_rejected_rows() -> None:
        rejected_df = _find_rejected_rows(resolved_df, required_cols, txn)
        write(
            QUARANTINED_TRANSITIONS,
            rejected_df.select(*transitions_df.columns, "reason"),
        )

    run_concurrently(txn.spark, write_facts, write_rejected_rows)


def _write_coverage(
    facts_df: DataFrame, source_df: DataFrame, txn: Transaction
) -> None:
    def write_facts() -> None:
        txn.replace(FACT_COVERAGE, facts_df)
        txn.drop(COVERAGE_VERSIONS)
        txn.verify(FACT_COVERAGE)

    def write_rejected_rows() -> None:
        txn.replace(
            QUARANTINED_COVERAGE,
            _find_rejected_rows(source_df, {"class_name_en": "no_class"}, txn),
        )

    run_concurrently(txn.spark, write_facts, write_rejected_rows)


def _sum_by_key(df: DataFrame, fact_table: Table) -> DataFrame:
    return df.groupBy(*fact_table.key).agg(F.sum("area_ha").alias("area_ha"))


def _filter_known_municipalities(totals_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Keep totals for known municipalities, sorted so a geocode filter can skip most data pages."""
    matched_df = totals_df.join(snapshot.read(DIM_MUNICIPALITY), "geocode", "left_semi")
    return matched_df.sortWithinPartitions("geocode")


def _find_rejected_rows(
    df: DataFrame, required_cols: dict[str, str], snapshot: Snapshot
) -> DataFrame:
    """Return rows with an unknown geocode or a null in ``required_cols``, with the ``reason``.

    Joining only to the few unknown geocodes avoids shuffling ``df``, whatever the dimension's size.
    """
    geocodes_df = df.select("geocode").distinct()
    unknown_df = geocodes_df.join(
        snapshot.read(DIM_MUNICIPALITY), "geocode", "left_anti"
    )
    unknown_df = materialize(unknown_df, "unknown-geocodes").withColumn(
        "is_unknown", F.lit(True)
    )
    reason = F.coalesce(
        F.when(F.col("is_unknown") | F.col("geocode").isNull(), "unknown_geocode"),
        *(
            F.when(F.col(column).isNull(), reason_code)
            for column, reason_code in required_cols.items()
        ),
    )
    flagged_df = lookup_join(df, unknown_df, ["geocode"], "left")
    return flagged_df.select(*df.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
