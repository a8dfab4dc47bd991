"""The published panel: CSV with a header, key columns first, months as ``yyyy-MM`` and nulls as empty fields.

``<location>/current`` contains only the latest panel and works with any CSV reader. A single-pair panel is one file,
``<location>/current/panel.csv``. Each version is written and committed in its own directory, then swapped in with
two renames: ``current`` back to its version name, and the new version to ``current``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from comove.errors import SetupError
from comove.functions.calendar import month_label, parse_month
from comove.operators.changes import has_same_rows
from comove.operators.partitioning import repartition_by_size
from comove.operators.reshape import union_all
from comove.sources.schemas import PANEL_MEASURES, PANEL_WEIGHT, double_columns_ddl
from comove.sources.table import Table, Version
from comove.workspace import Folder, cached

PAIR_KEY_DDL = ("pair_id bigint",)
CURRENT = "current"
SINGLE_FILE = "panel.csv"

# Marker file naming the version in the current directory. CSV readers skip files with a leading underscore.
_VERSION_FILE = "_VERSION"


class PanelTable(Table):
    """A published panel. ``keys`` lists the DDL definitions of the key columns, which precede ``period``.

    Each pair is stored in one file, sorted by month. ``single_file`` writes everything in one task and is
    intended for single-pair panels. The latest ``kept`` versions are retained and can be read by version number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = PAIR_KEY_DDL,
        single_file: bool = False,
        kept: int = 2,
    ):
        if kept < 1:
            raise SetupError("At least the current version must be kept.")
        schema = StructType.fromDDL(
            ", ".join([*keys, "period date", double_columns_ddl(PANEL_MEASURES)])
        )
        super().__init__(spark, path, schema, schema.names[: len(keys)])
        self.single_file = single_file or not keys
        self.kept_states = kept

    def offer(self, panel: DataFrame, pairs: DataFrame | None = None) -> Version | None:
        """Publish a rounded panel as the next version, or return ``None`` if it is empty or unchanged.

        If ``pairs`` is given, only those keys are replaced and all others are carried over.
        """
        self.finish_publication()
        # A cached panel stays partitioned by pair, so it is written without another shuffle.
        with cached(panel.select(*self.schema.names)) as incoming:
            published = self.read()
            replaced = (
                published
                if pairs is None
                else published.join(pairs, self.key, "left_semi")
            )
            if incoming.isEmpty() or (
                self.live_versions() and has_same_rows(replaced, incoming)
            ):
                return None
            carried_over = (
                [] if pairs is None else [published.join(pairs, self.key, "left_anti")]
            )
            super().replace(self._into_files(incoming, *carried_over))
        return self.live_versions()[-1]

    def replace(self, rows: DataFrame) -> DataFrame:
        return super().replace(self._into_files(rows))

    def finish_publication(self) -> None:
        """Promote the latest version to ``current`` if a run was interrupted between the commit and the swap."""
        for latest in self.live_versions():
            if self._folder.holds(latest.name):
                if self._folder.holds(CURRENT):
                    self._folder.rename(
                        CURRENT, self._folder.read_text(f"{CURRENT}/{_VERSION_FILE}")
                    )
                self._folder.rename(latest.name, CURRENT)

    def kept_versions(self) -> list[Version]:
        return self.versions()[-self.kept_states :]

    def read_version(self, version_number: int) -> DataFrame:
        for version in self.kept_versions():
            if version.number == version_number:
                return self._scan(version)
        raise SetupError(
            f"Version {version_number} of the panel at {self._folder.path} is not kept."
        )

    def published_files(self) -> str:
        """Return the current panel's path. The table path may also be an external CSV file or directory of CSV files."""
        for latest in self.live_versions():
            return self._files_of(latest)
        if not any(".csv" in name for name in self._folder.names()):
            raise SetupError(f"No panel has been published at {self._folder.path}.")
        return self._folder.path

    def read_published(self) -> DataFrame:
        return self._read_files(self.published_files())

    def _settle(self) -> None:
        self.finish_publication()
        super()._settle()

    def _files_of(self, version: Version) -> str:
        return f"{self._folder.path}/{version.name if self._folder.holds(version.name) else CURRENT}"

    def _scan(self, version: Version) -> DataFrame:
        return self._read_files(self._files_of(version))

    def _read_files(self, path: str) -> DataFrame:
        # Columns are resolved by position, so key names in the header may differ or be empty.
        csv_fields = [
            StructField("period", StringType()) if field.name == "period" else field
            for field in self.schema
        ]
        rows = self.spark.read.csv(
            path,
            StructType(csv_fields),
            header=True,
            enforceSchema=True,
            mode="FAILFAST",
        )
        return rows.withColumn("period", parse_month("period"))

    def _into_files(self, *dfs: DataFrame) -> DataFrame:
        """The rows of some parts that share no pair, with each pair in one partition."""
        if self.single_file:
            return union_all(dfs).repartition(1)
        return union_all(
            repartition_by_size(df, *self.key, weight=PANEL_WEIGHT) for df in dfs
        )

    def _write_files(self, rows: DataFrame, path: str) -> None:
        ordered = rows.sortWithinPartitions(*self.key, "period")
        ordered.withColumn("period", month_label("period")).write.csv(
            path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        version_dir = Folder(self.spark, path)
        version_dir.create(_VERSION_FILE, path.rpartition("/")[2])
        if self.single_file:
            (part_file,) = (
                name for name in version_dir.names() if name.endswith(".csv")
            )
            version_dir.rename(part_file, SINGLE_FILE)


def panel_keys(panel: DataFrame) -> list[str]:
    """Return DDL definitions for the key columns, which are all columns except the period and the measures."""
    return [
        f"{name} {dtype}"
        for name, dtype in panel.dtypes
        if name not in ("period", *PANEL_MEASURES)
    ]


def write_panel(panel: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Publish a panel, replacing the previous version, and return it as read back from the CSV.

    Readers continue to see the previous version until all files are written.
    """
    return PanelTable(panel.sparkSession, path, panel_keys(panel), single_file).replace(
        panel
    )


def read_panel(
    spark: SparkSession, path: str, keys: Sequence[str] | None = PAIR_KEY_DDL
) -> DataFrame:
    """Read a published panel. With ``keys=None``, infer from the header whether it has a ``pair_id`` or no key."""
    if keys is None:
        header = spark.read.text(PanelTable(spark, path).published_files()).first()
        keys = (
            PAIR_KEY_DDL
            if header is None or header.value.count(",") > len(PANEL_MEASURES)
            else ()
        )
    return PanelTable(spark, path, keys).read_published()
