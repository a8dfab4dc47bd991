"""Direct file I/O from tasks, on any filesystem that PyArrow can access from every executor.

Each task attempt writes uniquely named files and returns their metadata as rows. Spark commits those rows as a
manifest table, and readers open only the files it lists. A failed or retried task can leave orphaned files, but
readers never see an incorrect or partially written one, and no renames are needed.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from comove.errors import SetupError
from comove.workspace import Folder


def resolve_output_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an output folder, which must be empty or not yet exist."""
    folder = Folder(spark, path)
    if folder.names():
        raise SetupError(f"{path} is not empty.")
    return folder.address()


def create_file(folder: str, prefix: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file with a name unique across task attempts, and return its name and output stream."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"{prefix}-{uuid.uuid4().hex[:16]}{suffix}"
    return name, filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
