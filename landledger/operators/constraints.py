"""Checks for integrity constraints that a database would enforce but Parquet does not."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.errors import LoadRefusedError
from landledger.operators.reshape import union_all
from landledger.schemas import Table

# In a pre-aggregated table, this column holds the number of source rows that each row represents.
MERGED_ROWS = "merged_rows"


def row_weight(df: DataFrame) -> Column:
    """Return the number of source rows that each row represents."""
    return F.col(MERGED_ROWS) if MERGED_ROWS in df.columns else F.lit(1)


def validate_row_count(df: DataFrame, expected: int | None, description: str) -> None:
    """Raise `LoadRefusedError` if the row count is not ``expected``. ``None`` skips the check."""
    if expected is None:
        return
    actual = df.count()
    if actual != expected:
        raise LoadRefusedError(f"expected {expected} {description}, found {actual}")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls in one pass, as ``column_name``, ``checked_rows`` and ``null_rows``."""
    count_sql = f"coalesce(sum({MERGED_ROWS}) FILTER (WHERE {{}}), 0)".format
    map_args = ", ".join(
        f"'{column}', {count_sql(f'{column} IS NULL')}" for column in columns
    )
    weighted = df.withColumn(MERGED_ROWS, row_weight(df))
    totals = weighted.selectExpr(
        f"{count_sql('true')} AS checked_rows", f"map({map_args}) AS nulls"
    )
    null_counts = totals.selectExpr(
        "explode(nulls) AS (column_name, null_rows)", "checked_rows"
    )
    return null_counts.select("column_name", "checked_rows", "null_rows")


def count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows per key as ``copies``. As in SQL constraints, keys with a null are ignored."""
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.sum(row_weight(df)).alias("copies"))
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``."""
    return count_rows_per_key(df, key).filter(F.col("copies") > 1)


def find_constraint_violations(
    table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return the declared constraints that a table violates, as ``rule`` and ``broken_rows``.

    Args:
        table: The table to check.
        read_table: Returns the DataFrame for that table or any of its parent tables.
    """
    df = read_table(table)

    def to_violations(rule: Column, invalid_df: DataFrame, count_col: str) -> DataFrame:
        return invalid_df.select(
            rule.alias("rule"), F.col(count_col).alias("broken_rows")
        )

    nulls = count_nulls(df, table.required).filter(F.col("null_rows") > 0)
    violations = [
        to_violations(
            F.concat("column_name", F.lit(" is required")), nulls, "null_rows"
        )
    ]
    for key in filter(None, [table.key, *((column,) for column in table.unique)]):
        rule = F.lit(f"({', '.join(key)}) is unique")
        violations.append(to_violations(rule, find_duplicate_keys(df, key), "copies"))
    for column, parent in table.parents.items():
        parent_keys = read_table(parent).select(*parent.key).toDF(column)
        orphans = count_rows_per_key(df, [column]).join(
            parent_keys, column, "left_anti"
        )
        violations.append(
            to_violations(F.lit(f"{column} is in {parent.name}"), orphans, "copies")
        )
    return (
        union_all(violations)
        .groupBy("rule")
        .agg(F.sum("broken_rows").alias("broken_rows"))
    )


def validate_constraints(
    table: Table, read_table: Callable[[Table], DataFrame]
) -> None:
    """Raise `LoadRefusedError` if `find_constraint_violations` reports any violations."""
    violations = sorted(find_constraint_violations(table, read_table).collect())
    if violations:
        details = "; ".join(
            f"{count} rows break '{rule}'" for rule, count in violations
        )
        raise LoadRefusedError(f"{table.name}: {details}")
