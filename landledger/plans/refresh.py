"""Incremental refresh of the model and published views, with a per-city diff of the results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.ingest.transitions import Intake, upsert_slices
from landledger.operators.reshape import union_all
from landledger.plans.dimensions import insert_new_classes
from landledger.plans.facts import load_transition_facts
from landledger.plans.updates import upsert_coverage
from landledger.plans.views import VIEWS, ViewSpec, publish_views
from landledger.schemas import DIM_CLASS, STAGING_TRANSITION
from landledger.sources.storage import materialize, limit_task_size
from landledger.sources.warehouse import Snapshot, Warehouse
from landledger.study import DEFAULT_STUDY, Study


def _count_labels(tables: Snapshot) -> int:
    return tables.read(DIM_CLASS).filter("class_name_pt IS NOT NULL").count()


def refresh(
    warehouse: Warehouse,
    translations: DataFrame,
    updates: DataFrame | None = None,
    exports: Intake | None = None,
    study: Study = DEFAULT_STUDY,
) -> None:
    """Apply coverage updates and new exports in one transaction, then publish the views.

    Updates and exports can be applied in either order and safely replayed. Normally only the new
    exports' transition facts are loaded. If a class label is added, all staged transitions are
    reprocessed, since previously unmatched rows may now match.
    """
    with warehouse.transaction() as txn, txn.sized_tasks():
        initial_label_count = _count_labels(txn)
        if updates is not None:
            insert_new_classes(updates, translations, txn)
            upsert_coverage(updates, translations, txn)
        if exports is not None:
            upsert_slices(exports, txn)
        if _count_labels(txn) > initial_label_count:
            load_transition_facts(txn.read(STAGING_TRANSITION), txn)
        elif exports is not None:
            load_transition_facts(exports.rows, txn, exports.slices)
    publish_views(txn, study)


def _collect_per_city(rows: DataFrame, spec: ViewSpec, side: str) -> DataFrame:
    """Collect each city's rows into an array, bounded in size by its years, periods and classes."""
    value_columns = (column for column in rows.columns if column not in spec.key)
    row_struct = F.struct(F.struct(*spec.key[1:]).alias("key"), *value_columns)
    return rows.groupBy(spec.owner).agg(
        F.collect_list(row_struct).alias(side),
        F.sum(spec.hectares).alias(f"{side}_hectares"),
    )


def _count_adjacent_duplicates(sorted_array: Column) -> Column:
    """Count the array elements that equal the next element."""
    adjacent_pairs = F.arrays_zip(
        sorted_array.alias("item"),
        F.slice(sorted_array, 2, F.size(sorted_array)).alias("following"),
    )
    return F.size(
        F.filter(adjacent_pairs, lambda pair: pair["item"] == pair["following"])
    )


def changed_answers(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the added, removed, changed and unchanged rows per view and city.

    Keys are unique within a view and a city's rows are already co-located, so old and new rows are
    matched within per-city arrays instead of being shuffled on the full key.
    """

    def diff_view(name: str) -> DataFrame:
        spec = VIEWS[name]
        joined = _collect_per_city(before[name], spec, "old").join(
            _collect_per_city(after[name], spec, "new"), spec.owner, "full"
        )
        old_rows, new_rows = (F.coalesce(side, F.array()) for side in ("old", "new"))
        match_counts = joined.withColumn(
            "rows", F.sort_array(F.concat(old_rows, new_rows))
        ).withColumns(
            {
                "paired": _count_adjacent_duplicates(F.col("rows.key")).cast("bigint"),
                "kept_rows": _count_adjacent_duplicates(F.col("rows")).cast("bigint"),
            }
        )
        return match_counts.select(
            F.lit(name).alias("view_name"),
            F.col(spec.owner).alias("geocode"),
            (F.size(new_rows) - F.col("paired")).alias("added_rows"),
            (F.size(old_rows) - F.col("paired")).alias("removed_rows"),
            (F.col("paired") - F.col("kept_rows")).alias("changed_rows"),
            "kept_rows",
            F.col("new_hectares").alias("hectares"),
        )

    changes = union_all(map(diff_view, VIEWS))
    with limit_task_size(changes.sparkSession):
        return materialize(changes, "changed-answers")
