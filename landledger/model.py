"""The land model shared by all analyses: municipalities, stocks and flows.

A *stock* is the area of one class in one municipality and year. A *flow* is the area that
transitioned from one class to another in one municipality and period. The model can be backed by a
delivery's raw tables or by a built warehouse, and returns the same results from both.

Rows are pre-aggregated per municipality before joining the municipality table, so a city with a
million source rows contributes only a few rows to each downstream join.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.classes import is_change, leaf_class
from landledger.functions.numbers import zero_if_null, sum_if
from landledger.operators.joins import broadcast_if_small, lookup_join
from landledger.operators.reshape import sum_years, unpivot_years
from landledger.peers import find_anchor_group, build_comparison_groups
from landledger.schemas import (
    DIM_CLASS,
    DIM_MUNICIPALITY,
    FACT_COVERAGE,
    FACT_TRANSITION,
)
from landledger.sources.tables import SourceTables
from landledger.sources.warehouse import Snapshot
from landledger.study import DEFAULT_STUDY, Study

FLOW_GRAIN = ("period", "class_from", "class_to")


class LandModel(ABC):
    """Stocks and flows of known municipalities, enriched with municipality attributes."""

    def __init__(self, spark: SparkSession, study: Study) -> None:
        self.spark = spark
        self.study = study

    @property
    @abstractmethod
    def municipalities(self) -> DataFrame:
        """One row per ``geocode``, with its ``municipality``, ``state`` and ``population``."""

    @property
    @abstractmethod
    def legend(self) -> DataFrame:
        """Coverage classes that have a translation, as ``class_name_en`` and ``class_name_pt``."""

    @property
    @abstractmethod
    def _transitions(self) -> DataFrame:
        """Unaggregated transitions with a non-null area and both class labels in the legend."""

    @abstractmethod
    def _stocks(
        self, condition: Column, keys: list[str], years: Sequence[int] | None
    ) -> DataFrame:
        """Return matching stocks per ``keys`` and ``year``, with municipality attributes.

        If ``years`` is not set, include all years in the model.
        """

    def stocks(
        self, classes: Sequence[str] | None = None, years: Sequence[int] | None = None
    ) -> DataFrame:
        """Return ``area_ha`` per municipality, ``class_name_en`` and ``year`` (default: all)."""
        class_name = F.col("class_name_en")
        class_filter = (
            class_name.isNotNull()
            if classes is None
            else class_name.isin(list(classes))
        )
        return self._stocks(class_filter, ["geocode", "class_name_en"], years)

    def urban_stocks(self, years: Sequence[int] | None = None) -> DataFrame:
        """Return the urban ``area_ha`` per municipality and ``year``."""
        is_urban = F.col("class_name_en") == self.study.urban.name
        return self._stocks(is_urban, ["geocode"], years)

    def flows(
        self,
        condition: Column | None = None,
        by: Sequence[Column | str] = FLOW_GRAIN,
        measures: Sequence[Column] | None = None,
    ) -> DataFrame:
        """Aggregate each municipality's flows.

        Args:
            condition: Filter on ``period``, ``class_from``, ``class_to`` or ``area_ha``.
            by: Columns to group by within each municipality.
            measures: Aggregate expressions to compute instead of the sum of ``area_ha``.
        """
        measures = measures or [F.sum("area_ha").alias("area_ha")]
        totals_df = self._picked(condition).groupBy("geocode", *by).agg(*measures)
        return totals_df.join(self.municipalities, "geocode")

    def accounts(self, condition: Column | None = None) -> DataFrame:
        """Return hectares unchanged, gained and lost per municipality, period and class."""
        flow_classes = F.explode(F.array_distinct(F.array("class_from", "class_to")))
        is_gain = is_change() & (F.col("class_name") == F.col("class_to"))
        is_loss = is_change() & (F.col("class_name") == F.col("class_from"))
        return (
            self._picked(condition)
            .withColumn("class_name", flow_classes)
            .groupBy("geocode", "period", "class_name")
            .agg(
                zero_if_null(sum_if(~is_change())).alias("kept_ha"),
                zero_if_null(sum_if(is_gain)).alias("gained_ha"),
                zero_if_null(sum_if(is_loss)).alias("lost_ha"),
            )
            .withColumn("net_ha", F.col("gained_ha") - F.col("lost_ha"))
            .join(self.municipalities, "geocode", "left_semi")
        )

    def flow_lines(self, condition: Column | None = None) -> DataFrame:
        """Return unaggregated flows with their ``state``, for totals across municipalities."""
        flows_df = self._picked(condition).select("geocode", *FLOW_GRAIN, "area_ha")
        return lookup_join(
            flows_df, self.municipalities.select("geocode", "state"), ["geocode"]
        )

    def in_every_group(self, metrics_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each municipality's metrics to every comparison group it belongs to.

        Adds ``anchor_geocode`` and ``peer_rank``. With ``how="left"``, members without metrics are
        kept. When many cities tie on population, the same few are peers of all of them, so the join
        must handle skew.
        """
        return lookup_join(self._groups, metrics_df, ["geocode"], how)

    @cached_property
    def _groups(self) -> DataFrame:
        return build_comparison_groups(self.municipalities, self.study.peer_count).drop(
            "population_gap"
        )

    def _picked(self, condition: Column | None) -> DataFrame:
        return (
            self._transitions
            if condition is None
            else self._transitions.filter(condition)
        )


class SourceModel(LandModel):
    """Land model computed on demand from a directory of source tables."""

    def __init__(
        self, spark: SparkSession, source_dir: str, study: Study = DEFAULT_STUDY
    ) -> None:
        super().__init__(spark, study)
        self.sources = SourceTables(spark, source_dir, study)

    @cached_property
    def municipalities(self) -> DataFrame:
        return self.sources["municipalities"]

    @cached_property
    def classes(self) -> DataFrame:
        """Distinct ``class_name_en`` values in the coverage sheets, translated or not."""
        return (
            self.sources["coverage_sheet"]
            .select(leaf_class().alias("class_name_en"))
            .distinct()
        )

    @cached_property
    def legend(self) -> DataFrame:
        return self.sources["class_translations"].join(
            self.classes, "class_name_en", "left_semi"
        )

    @cached_property
    def _transitions(self) -> DataFrame:
        return filter_known_labels(self.sources["transition_rows"], self.legend)

    def _stocks(
        self, condition: Column, keys: list[str], years: Sequence[int] | None
    ) -> DataFrame:
        coverage_df = self.sources["coverage_sheet"].withColumn(
            "class_name_en", leaf_class()
        )
        years = years or self.study.years
        # Repartition by geocode before unpivoting to avoid a shuffle downstream.
        totals_df = sum_years(coverage_df.filter(condition), keys, years).repartition(
            "geocode"
        )
        return unpivot_years(totals_df.join(self.municipalities, "geocode"), years)


class StoredModel(LandModel):
    """Land model backed by the dimension and fact tables of one warehouse release."""

    def __init__(self, tables: Snapshot, study: Study = DEFAULT_STUDY) -> None:
        super().__init__(tables.spark, study)
        self.tables = tables

    @cached_property
    def municipalities(self) -> DataFrame:
        return self.tables.read(DIM_MUNICIPALITY).drop("is_comparison_group")

    @cached_property
    def legend(self) -> DataFrame:
        return (
            self.tables.read(DIM_CLASS)
            .select("class_name_en", "class_name_pt")
            .dropna()
        )

    @cached_property
    def _transitions(self) -> DataFrame:
        return read_named_transition_facts(self.tables, "class_name_pt")

    def _stocks(
        self, condition: Column, keys: list[str], years: Sequence[int] | None
    ) -> DataFrame:
        facts_df = read_named_coverage_facts(self.tables).filter(condition)
        if years:
            facts_df = facts_df.filter(F.col("year").isin(list(years)))
        return facts_df.select(*keys, "year", "area_ha").join(
            self.municipalities, "geocode"
        )


class AnchorModel(StoredModel):
    """Stored model restricted to the anchor's comparison group, for single-city studies.

    The group's few geocodes are collected first so the filter can be pushed down to the fact files.
    """

    @cached_property
    def municipalities(self) -> DataFrame:
        municipalities_df = StoredModel(self.tables).municipalities
        group = find_anchor_group(
            municipalities_df, self.study.anchor, self.study.peer_count
        ).collect()
        return municipalities_df.filter(
            F.col("geocode").isin([member.geocode for member in group])
        )


def filter_known_labels(transitions_df: DataFrame, legend_df: DataFrame) -> DataFrame:
    """Keep batch or streaming transitions with a non-null area and both labels in the legend."""
    labels_df = broadcast_if_small(legend_df.select("class_name_pt"))
    return (
        transitions_df.filter(F.col("area_ha").isNotNull())
        .join(labels_df.toDF("class_from"), "class_from", "left_semi")
        .join(labels_df.toDF("class_to"), "class_to", "left_semi")
    )


def read_named_coverage_facts(tables: Snapshot) -> DataFrame:
    """Read the coverage facts, resolving the class id to ``class_name_en``."""
    class_names_df = broadcast_if_small(
        tables.read(DIM_CLASS).select("class_id", "class_name_en")
    )
    facts_df = tables.read(FACT_COVERAGE).join(class_names_df, "class_id")
    return facts_df.select("geocode", "class_name_en", "year", "area_ha")


def read_named_transition_facts(tables: Snapshot, name_col: str) -> DataFrame:
    """Read the transition facts, resolving both class ids to the class dimension's ``name_col``."""
    class_names_df = broadcast_if_small(
        tables.read(DIM_CLASS).select("class_id", name_col)
    )
    return (
        tables.read(FACT_TRANSITION)
        .join(class_names_df.toDF("class_id_from", "class_from"), "class_id_from")
        .join(class_names_df.toDF("class_id_to", "class_to"), "class_id_to")
        .select("geocode", *FLOW_GRAIN, "area_ha")
    )
