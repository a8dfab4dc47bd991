"""Landing table readers. Reads use an explicit schema and, unless noted, convert NaN and infinities to null."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comove.errors import SetupError
from comove.functions.calendar import DateLike
from comove.functions.numeric import finite
from comove.operators.partitioning import bounded_scan
from comove.operators.selection import filter_since
from comove.sources import schemas
from comove.workspace import Folder

FORMATS = ("parquet", "orc", "csv", "json")
PANEL_INPUTS = ("prices", "indicators", "series_pairs")
LANDED_FILES_SCHEMA = "path string, length bigint, modified_ms bigint"

# Fail on a malformed line or mismatched header in a typed table instead of producing rows of nulls.
_TEXT_OPTIONS = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}


def reader_options(fmt: str) -> dict[str, str]:
    if fmt not in FORMATS:
        raise SetupError(f"Unknown format {fmt!r}; choose from {', '.join(FORMATS)}.")
    return _TEXT_OPTIONS if fmt in ("csv", "json") else {}


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null. A single NaN would otherwise propagate to every mean and maximum."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def read_table(
    spark: SparkSession, path: str, schema: str, fmt: str = "parquet"
) -> DataFrame:
    return missing_as_null(
        bounded_scan(
            spark,
            lambda reader: reader.load(str(path), fmt, schema, **reader_options(fmt)),
        )
    )


def filter_by_names(
    df: DataFrame, column: str, names: Sequence[str] | None
) -> DataFrame:
    """Filter to the given symbols or series, or keep all rows for ``None``. The filter is pushed down to the scan."""
    return df if names is None else df.where(F.col(column).isin(list(names)))


def read_prices(
    spark: SparkSession,
    path: str,
    symbols: Sequence[str] | None = None,
    start: DateLike | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read all daily price downloads, optionally filtered by symbol and an inclusive start date."""
    return filter_since(
        filter_by_names(
            read_table(spark, path, schemas.PRICES_SCHEMA, fmt), "symbol", symbols
        ),
        "ts",
        start,
    )


def read_indicators(
    spark: SparkSession,
    path: str,
    series_ids: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read all indicator downloads, optionally filtered by series. Rows with missing values are kept."""
    return filter_by_names(
        read_table(spark, path, schemas.INDICATORS_SCHEMA, fmt), "series_id", series_ids
    )


@dataclass(frozen=True)
class LandingZone:
    """A directory containing each landing table as a file or subdirectory named ``<table>.<format>``."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.{self.fmt}"

    def read(self, table: str) -> DataFrame:
        return read_table(
            self.spark, self.path(table), schemas.LANDING_SCHEMAS[table], self.fmt
        )

    def read_as_landed(self, table: str) -> DataFrame:
        """Read a table with NaN and infinities preserved, for jobs that copy rows."""
        schema = schemas.LANDING_SCHEMAS[table]
        options = reader_options(self.fmt)
        return bounded_scan(
            self.spark,
            lambda reader: reader.load(self.path(table), self.fmt, schema, **options),
        )

    def prices(self, symbols: Sequence[str] | None = None) -> DataFrame:
        return read_prices(self.spark, self.path("prices"), symbols, fmt=self.fmt)

    def indicators(self, series_ids: Sequence[str] | None = None) -> DataFrame:
        return read_indicators(
            self.spark, self.path("indicators"), series_ids, self.fmt
        )

    def pairs(self) -> DataFrame:
        return self.read("series_pairs")

    def files(self, table: str) -> DataFrame:
        """List a table's current files as ``LANDED_FILES_SCHEMA`` rows, without reading their contents."""
        listing = self.spark.read.format("binaryFile").load(self.existing_path(table))
        return listing.select(
            "path", "length", F.unix_millis("modificationTime").alias("modified_ms")
        )

    def read_files(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's :meth:`files`."""
        if not paths:
            return self.read(table).limit(0)
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        is_single_file = list(paths) == [Folder(self.spark, self.path(table)).address()]
        options = reader_options(self.fmt) | (
            {} if is_single_file else {"basePath": self.path(table)}
        )
        schema = schemas.LANDING_SCHEMAS[table]
        rows = bounded_scan(
            self.spark,
            lambda reader: reader.load(escaped_paths, self.fmt, schema, **options),
        )
        return missing_as_null(rows)

    def existing_path(self, table: str) -> str:
        if not self.folder:
            raise SetupError("The input folder is not set.")
        if not Folder(self.spark, self.path(table)).exists():
            raise SetupError(
                f"The input table '{table}' is missing at {self.path(table)}."
            )
        return self.path(table)

    def columns(self, table: str) -> list[str]:
        """Return the column names inferred from a table's files."""
        try:
            return self.spark.read.load(
                self.existing_path(table), self.fmt, **reader_options(self.fmt)
            ).columns
        except AnalysisException as error:
            raise SetupError(
                f"The input table '{table}' has no readable files at {self.path(table)}."
            ) from error

    def require(self, *tables: str) -> None:
        """Validate that the tables exist with all declared columns. A read would fill missing columns with nulls."""
        for table in tables:
            actual_columns = self.columns(table)
            missing_columns = [
                name
                for name in StructType.fromDDL(schemas.LANDING_SCHEMAS[table]).names
                if name not in actual_columns
            ]
            if missing_columns:
                raise SetupError(
                    f"The input table '{table}' lacks these columns: {', '.join(missing_columns)}."
                )

    def last_refresh(self) -> datetime:
        """Return the latest refresh time or, if there is none, ``datetime.min``, which precedes all downloads."""
        return self.read("refresh_runs").agg(F.max("run_at")).first()[0] or datetime.min

    def last_refreshes(self, count: int) -> list[datetime]:
        """Return up to ``count`` of the latest distinct refresh times, oldest first."""
        run_times = (
            self.read("refresh_runs")
            .select("run_at")
            .distinct()
            .orderBy(F.desc("run_at"))
        )
        return sorted(run.run_at for run in run_times.take(count))


def check_setup(landing: LandingZone, output_path: str, *tables: str) -> None:
    """Fail fast with a ``SetupError`` if a location, an input table or one of its columns is missing."""
    if not output_path:
        raise SetupError("The output location is not set.")
    landing.require(*tables)
