"""Moving between wide and long layouts, and shaping results for their readers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType


def year_column(year: int) -> str:
    """Name the column that holds ``year`` in a wide sheet."""
    return f"y{year}"


def sum_years(wide: DataFrame, keys: Sequence[str], years: Sequence[int]) -> DataFrame:
    """Sum each year column per key, null being a key like any other.

    Summing before `unpivot_years` shuffles one row per key instead of one per key and year.
    """
    columns = [year_column(year) for year in years]
    return wide.groupBy(*keys).sum(*columns).toDF(*keys, *columns)


def unpivot_years(wide: DataFrame, years: Sequence[int]) -> DataFrame:
    """Turn year columns into ``year`` and ``area_ha`` rows. A blank cell becomes zero.

    Unlike ``DataFrame.unpivot``, ``stack`` lets later steps reuse the partitioning of ``wide``.
    """
    columns = {year: year_column(year) for year in years}
    others = [column for column in wide.columns if column not in columns.values()]
    cells = ", ".join(f"{year}, {column}" for year, column in columns.items())
    long = wide.selectExpr(
        *others, f"stack({len(columns)}, {cells}) AS (year, area_ha)"
    )
    return long.selectExpr(*others, "year", "coalesce(area_ha, 0) AS area_ha")


def pivot_unique(
    rows: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    headings: Mapping[object, str],
) -> DataFrame:
    """Lay ``value`` out as a matrix, failing the job if two rows claim the same cell.

    Args:
        rows: The long rows.
        index: The columns that identify a row of the matrix.
        column: The column whose values become the matrix's columns.
        value: The column that fills the cells. A cell without a row is null.
        headings: The wanted values of ``column``, each with the name of its matrix column.
    """

    def cell(wanted: object, heading: str) -> Column:
        matches = F.col(column) == wanted
        complaint = F.concat(
            F.lit(f"two values for {heading} at "), F.to_json(F.struct(*index))
        )
        only_value = F.max(F.when(matches, F.col(value)))
        return F.when(F.count_if(matches) > 1, F.raise_error(complaint)).otherwise(
            only_value
        )

    cells = (
        cell(wanted, heading).alias(heading) for wanted, heading in headings.items()
    )
    return rows.groupBy(*index).agg(*cells)


def pivot_mean(
    rows: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    headings: Mapping[object, str],
) -> DataFrame:
    """Lay ``value`` out like `pivot_strict`, but average the rows that share a cell.

    Null values take no part, and a matrix row without any value is left out.
    """
    number = F.col(value).cast("double")
    cells = (
        F.avg(F.when(F.col(column) == wanted, number)).alias(heading)
        for wanted, heading in headings.items()
    )
    filled = rows.filter(number.isNotNull() & F.col(column).isin(list(headings)))
    return filled.groupBy(*index).agg(*cells)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep one whole row per key: the least by ``order``, nulls first, then by its other columns.

    This is an aggregate, not a window, so a frequent key is reduced before the shuffle.
    """
    others = [column for column in rows.columns if column not in (*keys, *order)]
    least = rows.groupBy(*keys).agg(F.min(F.struct(*order, *others)).alias("_row"))
    return least.select(*keys, "_row.*").select(*rows.columns)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping repeated rows."""
    return reduce(DataFrame.unionByName, frames)


def sort_within_groups(rows: DataFrame, group: str, *order: Column | str) -> DataFrame:
    """Deliver each group's rows together and in order. Groups must be small, as totals are.

    The groups themselves come in any order, which spares the sampling pass of a global sort.
    """
    return rows.repartition(group).sortWithinPartitions(group, *order)


def cast_report_types(rows: DataFrame) -> DataFrame:
    """Hand exact decimals over as doubles and integers as bigints, which any client can read."""
    plain = {DecimalType: "double", IntegerType: "bigint"}
    return rows.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS {plain[type(field.dataType)]}) AS `{field.name}`"
                if type(field.dataType) in plain
                else f"`{field.name}`"
            )
            for field in rows.schema
        )
    )
