"""File utilities that work on any file system accessible to the Spark session."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from whirlgauge.session import scratch_folder


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the folder entries visible to Spark readers, or return an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths in one call; a JVM round trip per name takes seconds in a folder with many batches.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(children)
    names = f",{listing[1:-1]}".split(f",{qualify_path(spark, folder).rstrip('/')}/")[
        1:
    ]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Convert a qualified Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri).removeprefix("file:"))


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_hidden_files(
    spark: SparkSession, folder: str, suffix_glob: str
) -> Iterator[str]:
    """Recursively yield the files ending in `suffix_glob` that Spark readers skip due to a `_` or `.` prefix."""
    fs, _ = _resolve_hadoop_path(spark, folder)
    folder_glob = re.sub(r"[][*?{}\\]", r"\\\g<0>", qualify_path(spark, folder))
    while fs.globStatus(_resolve_hadoop_path(spark, folder_glob)[1]):
        for status in fs.globStatus(
            _resolve_hadoop_path(spark, f"{folder_glob}/[_.]*{suffix_glob}")[1]
        ):
            yield status.getPath().toString()
        folder_glob += "/[^_.]*"


def write_atomically(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> None:
    """Create `folder/name` atomically.

    `write` populates a hidden staging folder, which is then renamed. Failed attempts stay hidden, and nothing is ever
    overwritten or deleted. Requires atomic folder renames and a single writer per `folder`.
    """
    staging_path = f"{folder}/_attempt-{uuid.uuid4().hex[:16]}"
    write(staging_path)
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target_path
    ):
        raise FileExistsError(
            f"could not commit {folder}/{name}; is another job writing there?"
        )


@contextmanager
def own_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared scratch folder and delete it on exit."""
    folder = qualify_path(spark, scratch_folder(spark, purpose))
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
