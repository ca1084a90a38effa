"""Running totals, ranks and nearest values along a numeric column, without a global sort.

A window over a whole state or country runs in one task. These operators first aggregate rows by
distinct value, then split the values into narrow range blocks that are processed in parallel.
Only a few rows per block are ever shuffled to a single partition, and the number of blocks is
bounded by the range of the numeric type, not by the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.numbers import zero_if_null
from landledger.operators.joins import lookup_join

# Blocks per unit of a value's natural logarithm. At 256 a block spans 0.4% of its values'
# magnitude, and all 38-digit decimals fit in 45,000 blocks. The nearest-value search shuffles
# several rows per block, so it uses wider blocks that span 6%.
_FINE_BLOCKS = 256
_WIDE_BLOCKS = 16


def _block_id(value_col: str, resolution: int) -> Column:
    """Return an order-preserving block ID, using a log scale to handle skewed values."""
    double_expr = f"double({value_col})"
    return F.expr(
        f"floor(sign({double_expr}) * log1p(abs({double_expr})) * {resolution})"
    )


def sum_below(
    df: DataFrame, group_cols: Sequence[str], value_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute exclusive running totals of ``measures`` per group, ordered by ``value_col``.

    Returns:
        One row per group and distinct non-null ``value_col``. The measures keep their original
        names and are zero for the lowest value in each group.
    """
    points_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumn("_block", _block_id(value_col, _FINE_BLOCKS))
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_blocks = preceding_rows.partitionBy(*group_cols).orderBy("_block")
    preceding_points = preceding_rows.partitionBy(*group_cols, "_block").orderBy(
        value_col
    )
    offsets_df = points_df.groupBy(*group_cols, "_block").agg(
        *(
            zero_if_null(F.sum(F.sum(m)).over(preceding_blocks)).alias(f"_{m}_offset")
            for m in measures
        )
    )
    totals = (
        F.col(f"_{m}_offset") + zero_if_null(F.sum(m).over(preceding_points))
        for m in measures
    )
    result_df = points_df.join(offsets_df, [*group_cols, "_block"]).select(
        *group_cols, value_col, *totals
    )
    return result_df.toDF(*group_cols, value_col, *measures)


def with_global_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``, the 1-based global rank by ``value_col`` in descending order.

    Ties share a rank and leave a gap. Null values get a null rank and do not affect other ranks.
    """
    negated_df = df.withColumn("_negated", -F.col(value_col))
    larger_counts_df = sum_below(
        negated_df.withColumn(rank_col, F.lit(1)), [], "_negated", [rank_col]
    )
    ranks_df = larger_counts_df.withColumn(rank_col, F.col(rank_col) + 1)
    return lookup_join(negated_df, ranks_df, ["_negated"], "left").drop("_negated")


def sum_within_range(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    radius: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` over all rows in the group that are within ``radius`` of each value.

    Each range sum is the difference of two running totals, which avoids a range self-join.

    Args:
        df: The input DataFrame.
        group_cols: The columns to group by.
        value_col: The integer column that the range is defined on.
        radius: Half the width of the inclusive range, as a non-negative integer expression
            derived from ``value_col``.
        measures: The columns to sum.

    Returns:
        One row per group and distinct ``value_col``, with each measure as ``band_<measure>``.
        Each range includes the rows at its centre.
    """
    points_df = df.groupBy(*group_cols, value_col).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    markers_df = points_df.withColumn("_reach", radius.cast("bigint")).selectExpr(
        *points_df.columns,
        f"stack(3, {value_col} - _reach, -1, bigint({value_col}), 0, {value_col} + _reach + 1, 1) (_at, _sign)",
    )
    is_centre = F.col("_sign") == 0
    weighted_df = markers_df.withColumns(
        {m: F.when(is_centre, F.col(m)) for m in measures}
    )
    return (
        markers_df.filter(~is_centre)
        .drop(*measures)
        .join(sum_below(weighted_df, group_cols, "_at", measures), [*group_cols, "_at"])
        .groupBy(*group_cols, value_col)
        .agg(*(F.sum(F.col("_sign") * F.col(m)).alias(f"band_{m}") for m in measures))
    )


def with_nearest(
    df: DataFrame, key_col: str, group_col: str, value_col: str, k: int
) -> DataFrame:
    """Add ``nearest``: the ``k`` other rows in the group that are closest by ``value_col``.

    ``nearest`` is an array of ``(gap, <key_col>)`` structs, sorted by gap and then by key. The
    result is exact. Among rows with equal values only the ``k + 1`` lowest keys can be neighbours,
    and all neighbours lie within ``k`` distinct values on either side.
    """
    key_window = Window.partitionBy(group_col, value_col).orderBy(key_col)
    points_df = (
        df.select(
            group_col,
            value_col,
            key_col,
            F.row_number().over(key_window).alias("_place"),
        )
        .filter(F.col("_place") <= k + 1)
        .groupBy(group_col, value_col)
        .agg(F.collect_list(F.struct(value_col, key_col)).alias("_members"))
    )
    gaps = F.transform(
        "_candidates",
        lambda candidate: F.struct(
            F.abs(candidate[value_col].cast("bigint") - F.col(value_col)).alias("gap"),
            candidate[key_col].alias(key_col),
        ),
    )
    candidates_df = _with_candidates(points_df, group_col, value_col, k).select(
        group_col, value_col, F.slice(F.sort_array(gaps), 1, k + 1).alias("nearest")
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate[key_col] != F.col(key_col)
    )
    return lookup_join(df, candidates_df, [group_col, value_col]).withColumn(
        "nearest", F.slice(neighbours, 1, k)
    )


def _with_candidates(
    points_df: DataFrame, group_col: str, value_col: str, k: int
) -> DataFrame:
    """Collect the ``_members`` of each point and of the ``k`` points on either side of it.

    Interior points have all their candidates in their own block. The few points at block
    boundaries share one partition per group in a second window pass, which covers the rest.
    """
    block_window = Window.partitionBy(group_col, "_block").orderBy(value_col)
    nearby_members = F.flatten(
        F.collect_list("_members").over(block_window.rowsBetween(-k, k))
    )
    is_inner = (
        F.lag(value_col, k).over(block_window).isNotNull()
        & F.lead(value_col, k).over(block_window).isNotNull()
    )
    return (
        points_df.withColumn("_block", _block_id(value_col, _WIDE_BLOCKS))
        .withColumns({"_in_block": nearby_members, "_is_inner": is_inner})
        .withColumn("_block", F.when(F.col("_is_inner"), F.col("_block")))
        .select(
            group_col,
            value_col,
            F.array_union("_in_block", nearby_members).alias("_candidates"),
        )
    )
