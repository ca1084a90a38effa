"""Distributed training of a fixed-size NumPy model by parameter averaging.

In each epoch, every task trains a local copy of the parameters on its partition. The copies are
then averaged, weighted by example count (McDonald et al., 2010). They are shuffled in chunks and
summed incrementally, so only the averaged model is ever collected to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landledger.llm.corpus import shuffle_file_cleanup
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

_CHUNK_SIZE = 1024

Learner = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]


def parameter_views(
    parameters: np.ndarray, *shapes: tuple[int, ...]
) -> list[np.ndarray]:
    """Split a flat parameter vector into consecutive views with the given shapes."""
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [
        part.reshape(shape) for part, shape in zip(np.split(parameters, ends), shapes)
    ]


def train_averaged_epoch(
    examples: DataFrame, parameters: np.ndarray, learner: Learner
) -> np.ndarray:
    """Train for one epoch and return the averaged parameters, unchanged if the input is empty.

    Args:
        examples: The training rows. Each partition trains one copy of the parameters.
        parameters: A flat float32 vector whose size does not depend on the data.
        learner: Updates a local copy in place from record batches and returns the example count.
    """
    broadcast_params = examples.sparkSession.sparkContext.broadcast(parameters)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use astype(): copy() would keep the unpickled dtype, which disables NumPy's fast paths.
        local_params = broadcast_params.value.astype(np.float32)
        if num_examples := learner(local_params, batches):
            starts = np.arange(0, len(local_params), _CHUNK_SIZE)
            values = [
                local_params[start : start + _CHUNK_SIZE].tobytes() for start in starts
            ]
            yield pa.record_batch(
                {
                    "start": starts,
                    "values": values,
                    "seen": [num_examples] * len(starts),
                }
            )

    def average_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        weights = defaultdict(int)
        for batch in batches:
            for start, values, num_examples in zip(*batch.to_pydict().values()):
                sums[start] += (
                    np.frombuffer(values, np.float32).astype(float) * num_examples
                )
                weights[start] += num_examples
        if sums:
            means = [
                (sums[start] / weights[start]).astype(np.float32).tobytes()
                for start in sums
            ]
            yield pa.record_batch({"start": list(sums), "values": means})

    chunks = examples.mapInArrow(
        train_partition, "start bigint, values binary, seen bigint"
    )
    with shuffle_file_cleanup(examples.sparkSession):
        means = chunks.repartition("start").mapInArrow(
            average_chunks, "start bigint, values binary"
        )
        averaged = b"".join(values for _, values in sorted(means.collect()))
    broadcast_params.destroy()
    return np.frombuffer(averaged, np.float32) if averaged else parameters
