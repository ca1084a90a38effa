"""The full build, from raw sheets and export files to staging, dimensions, facts and views.

A build runs on a warehouse branch that is isolated from readers. Each stage commits its table to
the branch once it is written and validated, which serves as a durable checkpoint. When all stages
are complete, the branch is published atomically as one release.
"""

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.errors import SettingError
from landledger.ingest.coverage import load_coverage
from landledger.ingest.population import load_population
from landledger.ingest.transitions import load_transitions, validate_exports
from landledger.operators.reshape import union_all
from landledger.plans import dimensions, facts
from landledger.plans.views import publish_views
from landledger.schemas import (
    AREA_TYPE,
    DIM_CLASS,
    DIM_MUNICIPALITY,
    FACT_COVERAGE,
    FACT_TRANSITION,
    MODEL_TABLES,
    STAGING_COVERAGE,
    STAGING_POPULATION,
    STAGING_TABLES,
    STAGING_TRANSITION,
    Table,
)
from landledger.session import run_concurrently
from landledger.sources.file_tree import read_archive_lines, tune_for_small_files
from landledger.sources.storage import materialize, splittable
from landledger.sources.tables import SourceTables
from landledger.sources.warehouse import Snapshot, Warehouse
from landledger.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

_OPEN_BUILD_KEY = "open_build"


@dataclass(frozen=True)
class BuildInputs:
    """The raw inputs to a build. ``export_lines`` comes from a directory tree or an archive.

    If an expected row count is given, a mismatch fails the build. ``set_aside`` holds the rows
    quarantined while reading workbooks, which are published with the build.
    """

    population_sheet: DataFrame
    coverage_sheet: DataFrame
    export_lines: DataFrame
    city_folders: DataFrame
    class_translations: DataFrame
    expected_population_rows: int | None = None
    expected_coverage_rows: int | None = None
    set_aside: Mapping[Table, DataFrame] = field(default_factory=dict)

    def digests(self) -> dict[str, str]:
        """Return a location-independent checksum for each input: the sum of its row hashes."""
        input_dfs = {
            name: df for name, df in vars(self).items() if isinstance(df, DataFrame)
        }
        hashes_df = union_all(
            df.drop("position").select(
                F.lit(name).alias("input"), F.xxhash64("*").alias("hash")
            )
            for name, df in input_dfs.items()
        )
        checksum = F.sum(F.col("hash").cast("decimal(20,0)")).cast("string")
        with tune_for_small_files(hashes_df.sparkSession):
            return dict(hashes_df.groupBy("input").agg(checksum).collect())


def inputs_from_sources(sources: SourceTables) -> BuildInputs:
    """Read all build inputs from one directory of source tables."""
    return BuildInputs(
        population_sheet=sources["population_sheet"],
        coverage_sheet=sources["coverage_sheet"],
        export_lines=read_archive_lines(sources["transition_files"]),
        city_folders=sources["city_folders"],
        class_translations=sources["class_translations"],
    )


def build(
    inputs: BuildInputs,
    warehouse: Warehouse,
    study: Study = DEFAULT_STUDY,
    resume: bool = False,
) -> list[str]:
    """Rebuild all seven tables from scratch, publish them atomically, and register the views.

    Anything derived from the previous build, such as groups and reports, is dropped.

    Args:
        inputs: The raw sheets, exports and manually maintained lookup tables.
        warehouse: The target warehouse. Readers see the previous build until this one completes.
        study: The anchor and peer count to flag, and the years to load.
        resume: Resume an interrupted build, if there is one, skipping its completed stages.

    Returns:
        The names of the tables that this call built.

    Raises:
        SettingError: If the build being resumed started with different inputs or study settings.
    """
    branch = _open_branch(
        warehouse, {"parameters": repr(study), "inputs": inputs.digests()}, resume
    )
    built_tables = _run_pending_stages(inputs, branch, study)
    with warehouse.transaction() as txn:
        txn.adopt(branch.snapshot())
        txn.replace_all(inputs.set_aside)
        txn.marks[_OPEN_BUILD_KEY] = None
    publish_views(txn, study)
    return built_tables


def _open_branch(
    warehouse: Warehouse, build_metadata: dict[str, object], resume: bool
) -> Warehouse:
    with warehouse.transaction() as txn:
        if not (resume and txn.marks.get(_OPEN_BUILD_KEY)):
            txn.marks[_OPEN_BUILD_KEY] = {
                "branch": f"build-{uuid4().hex}",
                **build_metadata,
            }
        for name, value in build_metadata.items():
            if txn.marks[_OPEN_BUILD_KEY][name] != value:
                raise SettingError(
                    f"the stopped build had other {name}; start a new one instead"
                )
        for table in (*STAGING_TABLES, *MODEL_TABLES):
            txn.declare(table)
    return warehouse.branch(txn.marks[_OPEN_BUILD_KEY]["branch"])


def _run_pending_stages(
    inputs: BuildInputs, branch: Warehouse, study: Study
) -> list[str]:
    built_tables, sheet_dfs = [], []
    with ExitStack() as stack:
        if not all(map(branch.snapshot().has, (STAGING_COVERAGE, FACT_COVERAGE))):
            sheet_df = stack.enter_context(
                splittable(inputs.coverage_sheet, "coverage-sheet-copy")
            )
            inputs, sheet_dfs = replace(inputs, coverage_sheet=sheet_df), [sheet_df]
        for stages in _Stages(inputs, branch, study).in_order():
            snapshot = branch.snapshot()
            pending = {
                table.name: run
                for table, run in stages.items()
                if not snapshot.has(table)
            }
            if pending:
                log.info("building %s", " and ".join(pending))
                with snapshot.sized_tasks(*sheet_dfs):
                    run_concurrently(branch.spark, *pending.values())
                built_tables.extend(pending)
    return built_tables


@dataclass(frozen=True)
class _Stages:
    inputs: BuildInputs
    branch: Warehouse
    study: Study

    def in_order(self) -> list[dict[Table, Callable[[], None]]]:
        """Group the stages in dependency order: each group depends only on earlier groups."""
        return [
            {STAGING_POPULATION: self.population, STAGING_COVERAGE: self.coverage},
            {DIM_MUNICIPALITY: self.municipalities, DIM_CLASS: self.classes},
            {STAGING_TRANSITION: self.transitions},
            {
                FACT_COVERAGE: self.coverage_facts,
                FACT_TRANSITION: self.transition_facts,
            },
        ]

    def population(self) -> None:
        expected = self.inputs.expected_population_rows
        load_population(
            self.inputs.population_sheet, self.branch, expected_rows=expected
        )

    def coverage(self) -> None:
        expected = self.inputs.expected_coverage_rows
        load_coverage(
            self.inputs.coverage_sheet, self.branch, self.study, expected_rows=expected
        )

    def municipalities(self) -> None:
        with self.branch.transaction() as txn:
            municipalities_df = dimensions.deduplicate_municipalities(
                txn.read(STAGING_POPULATION)
            )
            dimensions.insert_new_municipalities(municipalities_df, txn)
            dimensions.flag_comparison_group(txn, self.study)

    def classes(self) -> None:
        with self.branch.transaction() as txn:
            staged_df = txn.read(STAGING_COVERAGE)
            dimensions.insert_new_classes(
                staged_df, self.inputs.class_translations, txn
            )

    def transitions(self) -> None:
        municipalities_df = self.branch.read(DIM_MUNICIPALITY)
        validation_result = validate_exports(
            self.inputs.export_lines, self.inputs.city_folders, municipalities_df
        )
        load_transitions(validation_result, self.branch)

    def coverage_facts(self) -> None:
        with self.branch.transaction() as txn:
            facts.load_coverage_facts_from_sheet(
                self.inputs.coverage_sheet, txn, self.study
            )

    def transition_facts(self) -> None:
        with self.branch.transaction() as txn:
            facts.load_transition_facts(txn.read(STAGING_TRANSITION), txn)


def summarize_tables(snapshot: Snapshot) -> DataFrame:
    """Return ``row_count``, distinct ``geocodes`` and total ``area_ha`` for the seven tables."""

    def summarize_table(table: Table) -> DataFrame:
        geocode_count = (
            F.count_distinct("geocode") if "geocode" in table.columns else F.lit(None)
        )
        total_area = F.sum("area_ha") if "area_ha" in table.columns else F.lit(None)
        return snapshot.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            geocode_count.cast("bigint").alias("geocodes"),
            total_area.cast(AREA_TYPE).alias("area_ha"),
        )

    return union_all(map(summarize_table, (*STAGING_TABLES, *MODEL_TABLES)))


def summarize_facts_by_municipality(snapshot: Snapshot) -> DataFrame:
    """Return the row count and total area per municipality for each fact table."""
    report_df = snapshot.read(DIM_MUNICIPALITY).select("geocode", "municipality")
    with snapshot.sized_tasks():
        for kind, fact_table in {
            "coverage": FACT_COVERAGE,
            "transition": FACT_TRANSITION,
        }.items():
            row_count, total_area = F.count("*").alias(f"{kind}_facts"), F.sum(
                "area_ha"
            ).alias(f"{kind}_ha")
            # Materialize separately so no task holds both aggregations as well as the join sorts.
            totals_df = materialize(
                snapshot.read(fact_table).groupBy("geocode").agg(row_count, total_area),
                "totals",
            )
            report_df = report_df.join(totals_df, "geocode", "left").fillna(
                {f"{kind}_facts": 0}
            )
        return materialize(report_df, "facts-per-municipality")
