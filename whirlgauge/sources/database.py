"""JDBC source and sink for a relational database with one sample table per recording."""

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched
from math import ceil

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whirlgauge.functions.numbers import finite_or_null
from whirlgauge.session import checkpoint, run_in_parallel, create_small_df
from whirlgauge.sources.tables import SCHEMAS
from whirlgauge.spec import EXTERNAL_NAMES, MEASUREMENTS

BATCH_ROWS = 10_000

_ID_COLUMN = EXTERNAL_NAMES["sample_id"]
_SETTINGS_PREFIX = "spark.whirlgauge.jdbc."
_TABLES_PER_PLAN = 64

# A table name or a (schema, table) pair.
TableName = str | tuple[str, str]


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options` are Spark JDBC options, including credentials; `quote` is the identifier quote."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    quote: str = '"'
    max_name_length: int = 128
    rows_per_task: int = 250_000
    tables_at_once: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database that the session names in `spark.whirlgauge.jdbc.url`; other keys there become options."""
        settings = spark.conf.getAll
        options = {
            key.removeprefix(_SETTINGS_PREFIX): settings[key]
            for key in settings
            if key.startswith(_SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options) if "url" in options else None

    def append(self, samples: DataFrame, table: TableName) -> None:
        """Append samples in batches, creating the table if needed. NaN and infinity are stored as null."""
        self._insert(samples, table, f"sample_id AS {_ID_COLUMN}")

    def append_missing(self, samples: DataFrame, table: TableName) -> None:
        """Append only samples whose ID is not yet in the table, e.g. when retrying or repeating a load."""
        self.append(samples.filter("false"), table)
        existing_ids = self.read(samples.sparkSession, table).select("sample_id")
        self.append(samples.join(existing_ids, "sample_id", "anti"), table)

    def append_in_order(self, samples: DataFrame, table: TableName) -> None:
        """Append only the measurement columns, in `sample_id` order, to a table with auto-increment IDs.

        Insert order determines the IDs, so ranges of `rows_per_task` IDs are written sequentially, one transaction
        per range. Raises an error if the table does not exist.
        """
        self._connect(samples.sparkSession.read, dbtable=self._quoted(table)).load()
        pending = samples
        while (min_id := pending.agg(F.min("sample_id")).first()[0]) is not None:
            is_after_range = F.col("sample_id") >= min_id + self.rows_per_task
            self._insert(
                pending.filter(~is_after_range)
                .repartition(1)
                .sortWithinPartitions("sample_id"),
                table,
            )
            pending = samples.filter(is_after_range)

    def read(self, spark: SparkSession, table: TableName) -> DataFrame:
        return self.read_all(spark, [table])

    def read_all(
        self, spark: SparkSession, tables: Sequence[TableName], as_stored: bool = False
    ) -> DataFrame:
        """Read the tables' current samples, partitioned by ID range, with the table name as `recording`.

        A write task that fails just after committing is retried and inserts its rows twice. Unless `as_stored` is
        set, exact duplicates are therefore dropped, and conflicting rows with the same ID raise an error.
        """

        def read_group(group: Sequence[TableName]) -> DataFrame:
            jobs = zip(group, self._extents(spark, group), strict=True)
            dfs = run_in_parallel(
                spark,
                lambda job: self._read(spark, *job, as_stored),
                jobs,
                self.tables_at_once,
            )
            return reduce(DataFrame.union, dfs)

        if len(tables) <= _TABLES_PER_PLAN:
            return (
                read_group(tables)
                if tables
                else create_small_df(spark, SCHEMAS["sensor_samples"])
            )
        return reduce(
            DataFrame.union,
            (
                checkpoint(read_group(group))
                for group in batched(tables, _TABLES_PER_PLAN)
            ),
        )

    def _extents(
        self, spark: SparkSession, tables: Sequence[TableName]
    ) -> list[list[int]]:
        """Fetch each table's min ID, max ID, row count and distinct ID count in a single query."""
        key = self._quoted(_ID_COLUMN)
        aggregates = f"MIN({key}) AS low, MAX({key}) AS high, COUNT(*) AS n_rows, COUNT(DISTINCT {key}) AS n_ids"
        queries = (
            f"SELECT {i} AS place, {aggregates} FROM {self._quoted(table)}"
            for i, table in enumerate(tables)
        )
        rows = (
            self._connect(spark.read, query=" UNION ALL ".join(queries))
            .load()
            .collect()
        )
        return [[int(value or 0) for value in row[1:]] for row in sorted(rows)]

    def _read(
        self, spark: SparkSession, table: TableName, stats: list[int], as_stored: bool
    ) -> DataFrame:
        min_id, max_id, n_rows, n_ids = stats
        n_partitions = ceil(n_rows / self.rows_per_task) or 1
        partition_options = {
            "partitionColumn": _ID_COLUMN,
            "lowerBound": min_id,
            "upperBound": max_id,
            "numPartitions": n_partitions,
        }
        reader = self._connect(spark.read, fetchsize=BATCH_ROWS, **partition_options)
        raw_df = (
            reader.option("dbtable", self._quoted(table))
            .load()
            .filter(f"{_ID_COLUMN} <= {max_id} OR {_ID_COLUMN} IS NULL")
        )
        value_exprs = (
            f"double({EXTERNAL_NAMES[name]}) AS {name}" for name in MEASUREMENTS
        )
        samples = raw_df.selectExpr(f"bigint({_ID_COLUMN}) AS sample_id", *value_exprs)
        recording = table if isinstance(table, str) else ".".join(table)
        if n_rows > n_ids and not as_stored:
            samples = checkpoint(samples.distinct())
            if samples.count() > n_ids:
                raise ValueError(
                    f"table {recording} has different rows with the same {_ID_COLUMN}, or a row without one"
                )
        return samples.select(F.lit(recording).alias("recording"), "*")

    def _insert(self, samples: DataFrame, table: TableName, *key_exprs: str) -> None:
        value_exprs = (
            f"{finite_or_null(name)} AS {EXTERNAL_NAMES[name]}" for name in MEASUREMENTS
        )
        writer = self._connect(
            samples.selectExpr(*key_exprs, *value_exprs).write, batchsize=BATCH_ROWS
        )
        writer.option("dbtable", self._quoted(table)).mode("append").save()

    def _connect(self, reader_or_writer, **defaults):
        return reader_or_writer.format("jdbc").options(
            **{**defaults, **self.options, "url": self.url}
        )

    def _quoted(self, name: TableName) -> str:
        """Quote an identifier. Empty or overlong names get a hash suffix to stay unique, and are truncated to fit."""
        if not isinstance(name, str):
            return ".".join(map(self._quoted, name))
        if not 0 < len(name) <= self.max_name_length:
            name = f"{name[: self.max_name_length - 17]}~{hashlib.sha256(name.encode()).hexdigest()[:16]}"
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit. Derby ships with Spark and needs no server.

    The database is visible only to the JVM that created it, so this requires local mode.
    """
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            "executors cannot see an embedded database; pass a Database that all of them can reach"
        )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            connect(f"{url};drop=true")
