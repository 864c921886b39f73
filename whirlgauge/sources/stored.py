"""Parquet tables with idempotent writes, so a job can retry after a crash without duplicating rows.

Each write atomically commits one numbered partition and is skipped if that partition already exists.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.session import create_small_df
from whirlgauge.sources.files import list_visible_names, exists, write_atomically


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by run number, which is exposed to readers as `run_column`."""

    spark: SparkSession
    path: str
    schema: str
    run_column: str = "batch_no"
    partition_by: tuple[str, ...] = ()

    def runs(self) -> list[int]:
        partitions = (
            name.partition("=") for name in list_visible_names(self.spark, self.path)
        )
        return sorted(
            int(run_id) for column, _, run_id in partitions if column == self.run_column
        )

    def has_run(self, run_id: int) -> bool:
        return exists(self.spark, f"{self.path}/{self.run_column}={run_id}")

    def last_run(self) -> int:
        return max(self.runs(), default=0)

    def append(self, df: DataFrame, run_id: int) -> None:
        if not self.has_run(run_id):
            writer = df.write.partitionBy(*self.partition_by)
            write_atomically(
                self.spark, self.path, f"{self.run_column}={run_id}", writer.parquet
            )

    def read(self, run_ids: list[int] | None = None) -> DataFrame:
        """Read the given runs, or all runs by default."""
        schema = f"{self.schema}, {self.run_column} int"
        folders = [
            f"{self.path}/{self.run_column}={run_id}"
            for run_id in (self.runs() if run_ids is None else run_ids)
        ]
        if not folders:
            return create_small_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", str(self.path))
            .parquet(*folders)
        )
        # Spark reads empty-string partition values as null.
        return df.fillna("", self.partition_by) if self.partition_by else df


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row per key.

    A version that is a multiple of `fan_in` ** k compacts the changes of that many most recent versions. Over n
    versions, a row is therefore written about log n times, and a read opens about `fan_in` * log n versions.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    fan_in: int = 8

    def last_version(self) -> int:
        return self._versions.last_run()

    def has_version(self, version: int) -> bool:
        return self._versions.has_run(version)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must have one row per key. Repeating a version is a no-op."""
        if (span := self._span(version)) > 1:
            prior_changes = self._log(after=version - span)
            df = self._newest(
                prior_changes.unionByName(df.withColumn("version", F.lit(version)))
            )
        self._versions.append(df, version)

    def read(self) -> DataFrame:
        return self._newest(self._log())

    @property
    def _versions(self) -> AppendTable:
        return AppendTable(self.spark, self.path, self.schema, "version")

    def _span(self, version: int) -> int:
        """Return the number of versions compacted into `version`, including itself."""
        span = 1
        while version and version % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _log(self, after: int = -1) -> DataFrame:
        """Read the minimal set of versions covering all changes since version `after`."""
        to_read = []
        for version in reversed(self._versions.runs()):
            if version > after and (
                not to_read or version <= to_read[-1] - self._span(to_read[-1])
            ):
                to_read.append(version)
        return self._versions.read(to_read)

    def _newest(self, changelog: DataFrame) -> DataFrame:
        columns = [name for name in changelog.columns if name != "version"]
        return (
            changelog.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*columns), "version").alias("row"))
            .select("row.*")
        )
