"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comove.catalog import get_equivalent_sql
from comove.sources import schemas
from comove.sources.landing import LandingZone
from comove.workspace import Folder

NAN, INF = float("nan"), float("inf")

DAILY_PRICES_SCHEMA = (
    "ts date, open double, high double, low double, close double, volume bigint"
)
DAILY_PRICES_WITH_GAP = [
    ("2020-01-02", None, 105, 95, 100, 1000),
    ("2020-01-15", 101, 120, 100, 110, 2000),
    ("2020-01-30", 111, 115, 80, None, 3000),
    ("2020-03-02", 112, 125, 100, 121, 500),
    ("2020-04-30", 120, 140, 112, 133.1, 700),
]

WIDE_PRICES_SCHEMA = (
    "ts date, fetched_at timestamp_ntz, open_ab double, high_ab double, low_ab double, close_ab double, "
    "volume_ab bigint, `close_c.d_e` double, `volume_c.d_e` bigint"
)


def month(offset: int, year: int = 2020) -> date:
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return date(year + offset // 12, offset % 12 + 1, 1)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Dates and timestamps may be ISO strings."""
    arrow_schema, rows = to_arrow_schema(StructType.fromDDL(schema)), list(rows)

    def coerce_value(value, data_type: pa.DataType):
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (
                date.fromisoformat(value)
                if pa.types.is_date(data_type)
                else datetime.fromisoformat(value)
            )
        return value

    columns = [
        pa.array([coerce_value(row[i], field.type) for row in rows], field.type)
        for i, field in enumerate(arrow_schema)
    ]
    return pa.Table.from_arrays(columns, schema=arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_pair_histories(
    spark: SparkSession,
    columns: Sequence[str],
    series_by_pair: dict[int, Sequence[Sequence]],
) -> DataFrame:
    """Build consecutive monthly rows from one sequence of values per pair and column. NaN is converted to null."""
    rows = [
        (
            pair_id,
            month(offset, 1990),
            *(None if np.isnan(value) else float(value) for value in values),
        )
        for pair_id, series in series_by_pair.items()
        for offset, values in enumerate(zip(*series, strict=True))
    ]
    return frame(
        spark,
        f"pair_id bigint, period date, {schemas.double_columns_ddl(columns)}",
        rows,
    )


def write_landing(
    spark: SparkSession, landing_dir: Path, **tables: Iterable[Sequence]
) -> LandingZone:
    landing_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(
                schemas.LANDING_SCHEMAS.get(name, WIDE_PRICES_SCHEMA), rows
            ),
            landing_dir / f"{name}.parquet",
        )
    return LandingZone(spark, str(landing_dir))


def land_file(landing: LandingZone, table: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet file to a landing table stored as a directory."""
    table_dir = Path(landing.path(table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schemas.LANDING_SCHEMAS[table], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@contextmanager
def stopped_at_commit(table_path: Path) -> Iterator[None]:
    """Inject a failure after a table's new files are written but before they are committed, and expect the block to raise it."""
    original_create = Folder.create

    def fail_on_commit(folder: Folder, name: str, text: str) -> bool:
        if folder.path == str(table_path):
            raise RuntimeError("stopped by the test")
        return original_create(folder, name, text)

    with patch.object(Folder, "create", fail_on_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted by all columns, with dates and timestamps converted to strings."""
    df = df.select(*columns) if columns else df
    rows = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in df.collect()
    ]
    return sorted(rows, key=_nulls_first_key)


def nearly(row: Sequence, **tolerance: float) -> tuple:
    """Wrap the row's numeric values in ``pytest.approx`` with the given tolerance."""
    return tuple(
        (
            value
            if value is None or isinstance(value, str)
            else pytest.approx(value, **tolerance)
        )
        for value in row
    )


def column(df: DataFrame, name: str, order: str = "period") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with every landing table registered as a view."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_equivalent_sql(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, get_equivalent_sql(query_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Float columns are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows, expected_rows = (
        sorted(
            zip(
                *(table[name].to_pylist() for name in exact_cols + float_cols),
                strict=True,
            ),
            key=_nulls_first_key,
        )
        for table in (actual, expected)
    )
    assert [row[: len(exact_cols)] for row in actual_rows] == [
        row[: len(exact_cols)] for row in expected_rows
    ]
    for i, name in enumerate(float_cols, len(exact_cols)):
        assert [row[i] is None for row in actual_rows] == [
            row[i] is None for row in expected_rows
        ], name
        actual_values, expected_values = (
            np.array([row[i] for row in rows], dtype=float)
            for rows in (actual_rows, expected_rows)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )


def _normalize_schema(table: pa.Table) -> list[tuple]:
    """Return column names and types, ignoring engine-specific field names for list elements."""
    return [
        (field.name, field.type.id, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _nulls_first_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
