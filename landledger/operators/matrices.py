"""Operations on many small matrices, each stored as an edge list of source, target and weight."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of times a transition matrix is squared. Squaring n times advances the chain 2**n steps.
_NUM_SQUARINGS = 128


def to_transition_rates(
    edges: DataFrame, keys: Sequence[str], source: str, target: str, weight: str
) -> DataFrame:
    """Return each source ``label`` with its ``outlets``: its targets and their transition rates."""
    total_weight = F.sum(weight).cast("double")
    transitions = F.transform(
        F.collect_list(F.struct(target, weight)),
        lambda edge: F.struct(
            edge[target].alias("label"),
            (edge[weight].cast("double") / total_weight).alias("rate"),
        ),
    )
    return edges.groupBy(*keys, F.col(source).alias("label")).agg(
        transitions.alias("outlets")
    )


def apply_transition_rates(
    amounts: DataFrame, rates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Distribute each label's ``amount`` across its targets according to the transition rates.

    A label with no outgoing transitions keeps its amount. Any other label with no inflow stays in
    the result with an amount of zero.
    """
    self_loop = F.struct(
        "label", F.col("outlets").isNull().cast("double").alias("rate")
    )
    transitions = F.array_append(F.coalesce("outlets", F.array()), self_loop)
    return (
        amounts.join(rates, [*keys, "label"], "left")
        .select(*keys, "amount", F.inline(transitions))
        .groupBy(*keys, "label")
        .agg(F.sum(F.col("amount") * F.col("rate")).alias("amount"))
    )


def compute_steady_state_shares(
    edges: DataFrame, key: str, source: str, target: str, weight: str
) -> DataFrame:
    """Compute each Markov chain's steady state, starting from each label's share of the inflow.

    The result is the limit of the mean share over repeated `apply_transition_rates` steps, which
    exists even for a periodic chain. The corresponding lazy chain has the same limit and is
    aperiodic, so squaring its matrix converges, however slowly the original chain mixes.

    Returns:
        ``key``, ``label``, ``current_share`` and ``long_run_share``.
    """

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        labels, indices = np.unique(
            pdf[[source, target]].to_numpy().ravel(), return_inverse=True
        )
        weights = np.zeros((len(labels), len(labels)))
        weights[indices[::2], indices[1::2]] = pdf[weight]
        current_shares = weights.sum(axis=0) / weights.sum()
        outflow = weights.sum(axis=1)
        transitions = weights + np.diag(np.where(outflow > 0, outflow, 1))
        for _ in range(_NUM_SQUARINGS):
            transitions /= transitions.sum(axis=1, keepdims=True)
            transitions = transitions @ transitions
        shares = {
            "current_share": current_shares,
            "long_run_share": current_shares @ transitions,
        }
        return pd.DataFrame({key: pdf[key].iloc[0], "label": labels, **shares})

    cells = edges.select(key, source, target, F.col(weight).cast("double"))
    result_ddl = "label string, current_share double, long_run_share double"
    return cells.groupBy(key).applyInPandas(
        solve, f"{key} {dict(cells.dtypes)[key]}, {result_ddl}"
    )


def fit_to_margins(cells: Column, num_iterations: int) -> Column:
    """Scale a matrix towards given row and column totals, by iterative proportional fitting.

    Args:
        cells: One matrix, as an array of structs: ``source``, ``target``, a positive ``weight``,
            and the desired ``source_total`` and ``target_total``. A null total skips that scaling.
        num_iterations: The number of iterations. Each scales the sources, then the targets.

    Returns:
        The fitted weights, in the order of the cells. All matrices of a batch are fitted together.
    """

    @F.arrow_udf("array<double>")
    def fit(matrices: pa.Array) -> pa.Array:
        entries = matrices.flatten()
        matrix_ids = matrices.value_parent_indices().to_numpy()
        margins = []
        for side in ("source", "target"):
            labels = entries.field(side).dictionary_encode()
            group_ids = matrix_ids * len(labels.dictionary) + labels.indices.to_numpy()
            margins.append(
                (
                    group_ids,
                    entries.field(f"{side}_total").to_numpy(zero_copy_only=False),
                )
            )
        weights = entries.field("weight").to_numpy()
        for _ in range(num_iterations):
            for group_ids, desired in margins:
                totals = np.bincount(group_ids, weights)[group_ids]
                weights = np.where(
                    np.isnan(desired), weights, weights / totals * desired
                )
        offsets = np.append(0, matrices.value_lengths().to_numpy().cumsum())
        return pa.ListArray.from_arrays(offsets, weights)

    return fit(cells)
