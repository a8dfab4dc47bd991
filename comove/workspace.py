"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from comove.errors import SetupError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_folders: ContextVar[list[Folder] | None] = ContextVar(
    "stashes", default=None
)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._handle.suffix(f"/{name}"))

    def bytes_in(self, name: str) -> int:
        return self._files.getContentSummary(
            self._handle.suffix(f"/{name}")
        ).getLength()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._handle.suffix(f"/{name}"))) as stream:
            return stream.readAllBytes().decode()

    def create(self, name: str, text: str) -> bool:
        """Create a small text file if it does not exist, and return whether this call created it."""
        target = self._files.makeQualified(self._handle.suffix(f"/{name}"))
        try:
            # Check-and-create is not atomic on Hadoop's local file system, so concurrent writers could race.
            is_local = target.toUri().getScheme() == "file"
            stream = (
                open(target.toUri().getPath(), "xb")
                if is_local
                else self._files.create(target, False)
            )
        except (FileExistsError, Py4JJavaError):
            if self.holds(name):
                return False
            raise
        with closing(stream):
            stream.write(text.encode())
        return True

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        source, target = (
            self._handle.suffix(f"/{child_name}") for child_name in (name, new_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}.")

    def remove(self) -> None:
        """Delete recursively. Only use this on a uniquely named directory that the caller created in this run."""
        self._files.delete(self._handle, True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. It must be configured unless running in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise SetupError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a fallback temp directory. The session is left unchanged so its owner can still configure one later."""
    return f"file:{tempfile.mkdtemp(prefix='comove-')}"


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared root, grouped by application to simplify cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/comove-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str, is_result: bool = False) -> DataFrame:
    """Write a DataFrame as Parquet under the shared root and read it back.

    This truncates the lineage, lets several consumers share one computation, and gives the planner accurate
    size statistics, so that it only broadcasts data that really is small. Set ``is_result`` for a DataFrame that
    a job returns to its caller, to exclude it from cleanup by :func:`released_stashes`.
    """
    path = make_work_path(df.sparkSession, prefix)
    if not is_result and (tracked_folders := _materialized_folders.get()) is not None:
        tracked_folders.append(Folder(df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def released_stashes() -> Iterator[None]:
    """On exit, delete the intermediate data materialized in the block. Dependent outputs must be written by then."""
    tracked_folders: list[Folder] = []
    token = _materialized_folders.set(tracked_folders)
    try:
        yield
    finally:
        _materialized_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
