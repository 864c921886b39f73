"""File-based averaging of the large vectors produced by training tasks.

A network and its optimiser state take up to about 60 MB, and every shard returns one per epoch. Collecting and
broadcasting them would make the driver the bottleneck. Instead, tasks write them to shared storage, where they also
survive executor loss, and return only the file names. The storage must be accessible to Arrow: a mounted path, HDFS,
S3, GCS or Azure.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from whirlgauge.session import scratch_folder
from whirlgauge.sources.files import open_folder, own_folder, qualify_path

# The driver averages up to this many files directly. Larger sets are first tree-reduced by Spark tasks.
MAX_PARTIALS = 4
FAN_IN = 16

# Small files have a higher limit, because the driver can read them in less time than it takes to start a Spark job.
MAX_SMALL_SHARES, SMALL_SHARE_BYTES = 64, 262_144

_CHUNK_SIZE = 131_072

# A file name and its weight, the number of frames it was computed from.
PartialMean = tuple[str, int]


@dataclass(frozen=True)
class Exchange:
    """A directory of arrays with the same shape and dtype."""

    uri: str
    shape: tuple[int, ...]
    dtype: str

    def put(self, values: np.ndarray) -> str:
        """Write an array under a unique name, so a task retry cannot overwrite the successful attempt's output."""
        fs, folder = open_folder(self.uri)
        name = uuid.uuid4().hex
        with fs.open_output_stream(f"{folder}/{name}") as file:
            file.write(pa.py_buffer(np.ascontiguousarray(values, self.dtype)))
        return name

    def get(self, name: str) -> np.ndarray:
        fs, folder = open_folder(self.uri)
        values = np.empty(self.shape, self.dtype)
        with fs.open_input_stream(f"{folder}/{name}") as file:
            if file.readinto(values) != values.nbytes:
                raise OSError(f"{folder}/{name} is cut off")
        return values

    def mean(self, partials: Sequence[PartialMean]) -> np.ndarray:
        """Return the weighted mean, summing in the given order so that reruns are bitwise reproducible."""
        fs, folder = open_folder(self.uri)
        total_weight = sum(weight for _, weight in partials)
        mean = np.zeros(self.shape, self.dtype)
        buffer = np.empty(_CHUNK_SIZE, self.dtype)
        for name, weight in partials:
            with fs.open_input_stream(f"{folder}/{name}") as file:
                for start in range(0, mean.size, _CHUNK_SIZE):
                    chunk = buffer[: mean.size - start]
                    if file.readinto(chunk) != chunk.nbytes:
                        raise OSError(f"{folder}/{name} is cut off")
                    chunk *= weight / total_weight
                    mean.ravel()[start : start + _CHUNK_SIZE] += chunk
        return mean

    def discard(self, partials: Sequence[PartialMean]) -> None:
        fs, folder = open_folder(self.uri)
        with ThreadPoolExecutor(FAN_IN) as pool:
            list(pool.map(fs.delete_file, (f"{folder}/{name}" for name, _ in partials)))


@contextmanager
def new_exchange(
    spark: SparkSession, shape: tuple[int, ...], dtype: str
) -> Iterator[Exchange]:
    """Yield an exchange backed by a dedicated scratch directory that is deleted on exit."""
    with own_folder(spark, "exchange") as folder:
        yield Exchange(folder, shape, dtype)


def store_array(spark: SparkSession, values: np.ndarray) -> Callable[[], np.ndarray]:
    """Write an array to shared storage and return a loader that any task can call."""
    exchange = Exchange(
        qualify_path(spark, scratch_folder(spark, "array")),
        values.shape,
        values.dtype.name,
    )
    fs, folder = open_folder(exchange.uri)
    fs.create_dir(folder)
    return partial(exchange.get, exchange.put(values))


def collect_weighted_mean(
    spark: SparkSession, exchange: Exchange, partials: list[PartialMean]
) -> np.ndarray:
    """Return the weighted mean of any number of partial means and delete their files."""
    is_small = (
        prod(exchange.shape) * np.dtype(exchange.dtype).itemsize <= SMALL_SHARE_BYTES
    )
    if not is_small or len(partials) > MAX_SMALL_SHARES:
        partials = reduce_partials(spark, exchange, partials)
    mean = exchange.mean(partials)
    exchange.discard(partials)
    return mean


def reduce_partials(
    spark: SparkSession, exchange: Exchange, partials: list[PartialMean]
) -> list[PartialMean]:
    """Tree-reduce the partial means to at most `MAX_PARTIALS`, preserving their weighted mean."""
    if len(partials) <= MAX_PARTIALS:
        return partials
    n_groups = max(2, ceil(len(partials) / FAN_IN))

    def average_groups(batches):
        for batch in batches:
            for group_no in batch["id"].to_pylist():
                group = partials[group_no::n_groups]
                name, weight = exchange.put(exchange.mean(group)), sum(
                    weight for _, weight in group
                )
                yield pa.record_batch(
                    {"group_no": [group_no], "name": [name], "weight": [weight]}
                )

    group_nos = spark.range(n_groups, numPartitions=n_groups)
    group_means = group_nos.mapInArrow(
        average_groups, "group_no long, name string, weight long"
    )
    combined = [(name, weight) for _, name, weight in sorted(group_means.collect())]
    exchange.discard(partials)
    return reduce_partials(spark, exchange, combined)
