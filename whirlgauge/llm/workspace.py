"""Intermediate tables persisted to shared storage so that they survive executor loss."""

import gc
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.sources.files import own_folder

Store = Callable[[DataFrame], DataFrame]


def write_table(df: DataFrame, path: str, zstd_level: int = 1) -> DataFrame:
    """Write `df` as Parquet to a new directory and return a DataFrame that reads from it."""
    df.write.option("parquet.compression.codec.zstd.level", zstd_level).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame until the context exits. Checkpoint anything needed later."""
    table_ids = count()
    with own_folder(spark, purpose) as folder:
        yield lambda df: write_table(df, f"{folder}/table-{next(table_ids)}")
    # Spark only deletes shuffle files once their owner is garbage collected, which can take a long time on an idle heap.
    gc.collect()
    spark._jvm.System.gc()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced DataFrames' shuffle files before more are written."""
    gc.collect()
    # Py4J releases the corresponding JVM objects from a thread that polls once per second.
    time.sleep(1.2)
    spark._jvm.System.gc()


class HashPartition(NamedTuple):
    """One of `n_parts` roughly equal hash partitions of the key space."""

    number: int
    n_parts: int

    def of(self, df: DataFrame, key: str) -> DataFrame:
        return df.filter(self.has(key))

    def has(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.n_parts)) == self.number

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.astype(np.uint32) >> 8) % self.n_parts == self.number


@dataclass
class MultiPassRunner:
    """Runs jobs one hash partition at a time to limit peak shuffle disk usage to about `max_bytes`."""

    max_bytes: int
    held_bytes: int = 0

    def run(
        self,
        store: Store,
        shuffle_bytes: int,
        job: Callable[[HashPartition], DataFrame],
    ) -> DataFrame:
        """Materialize `job` for each partition and return the union of the results.

        `shuffle_bytes` estimates the total shuffle size and never affects the result.
        """
        n_partitions = shuffle_bytes // self.max_bytes + 1
        results = []
        for partition_id in range(n_partitions):
            results.append(store(job(HashPartition(partition_id, n_partitions))))
            self.held_bytes += shuffle_bytes // n_partitions
            if self.held_bytes > self.max_bytes // 4:
                release_shuffles(results[-1].sparkSession)
                self.held_bytes = 0
        return reduce(DataFrame.union, results)
