"""Backfill a streaming job by replaying historical data in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.sources.warehouse import Warehouse
from landledger.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3


def split_by_arrival_time(
    history_df: DataFrame, arrival_col: str, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into consecutive arrival time ranges with roughly equal row counts."""
    arrival = F.unix_seconds(F.col(arrival_col).cast("timestamp"))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    cutoffs = history_df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    batch_index = sum(
        (F.when(arrival > cutoff, 1).otherwise(0) for cutoff in cutoffs), F.lit(0)
    )
    return [history_df.filter(batch_index == i) for i in range(len(cutoffs) + 1)]


def replay(
    batches: list[DataFrame],
    write_to_source: Callable[[DataFrame], object],
    job: StreamJob,
    warehouse: Warehouse,
) -> None:
    """Replay one batch at a time. The job stops after each and resumes from its checkpoint."""
    for batch_df in batches:
        write_to_source(batch_df)
        job.catch_up(warehouse)
