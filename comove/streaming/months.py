"""Monthly bars and indicator levels, updated incrementally from streams of daily downloads.

Each batch is merged into a store of the latest daily records, and only the affected months are re-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comove.catalog import query
from comove.functions.calendar import DateLike
from comove.operators.selection import build_pushdown_filter, filter_since
from comove.plans.bars import SYMBOL, fill_bars_and_add_returns, roll_up
from comove.plans.history import START_DATE
from comove.plans.panel import PanelConfig, assemble_panel
from comove.sources.day_store import DayStore
from comove.sources.landing import LandingZone
from comove.sources.schemas import (
    BAR_LEVELS,
    PRICE_FIELDS,
    PRICES_SCHEMA,
    double_columns_ddl,
)
from comove.sources.table import Table
from comove.streaming.batches import for_each_batch, replay
from comove.workspace import make_work_path

_QUOTES_SCHEMA = f"feed string, name string, ts date, {double_columns_ddl(PRICE_FIELDS)}, volume bigint, fetched_at timestamp_ntz"
_BAR_SCHEMA = (
    f"period date, n_days bigint, {double_columns_ddl([*BAR_LEVELS, 'px_range_pct'])}"
)


def bars_table(spark: SparkSession, output: str) -> Table:
    """Return the table of monthly bars, without gap filling or month-over-month returns."""
    return Table(
        spark,
        f"{output}/bars",
        f"symbol string, {_BAR_SCHEMA}",
        key=["symbol", "period"],
    )


class MonthStore:
    """Stores both feeds in one daily table and one monthly table, so each batch needs only two writes.

    An indicator observation is stored as a quote with only a close, so its monthly level is the bar's average close.
    """

    KEYS = ("feed", "name")

    def __init__(self, spark: SparkSession, output: str):
        self.days = DayStore(spark, f"{output}/days", _QUOTES_SCHEMA, self.KEYS)
        schema = f"feed string, name string, {_BAR_SCHEMA}"
        self.table = Table(
            spark, f"{output}/months", schema, [*self.KEYS, "period"], folders=["feed"]
        )

    @staticmethod
    def quotes_of_prices(prices_df: DataFrame) -> DataFrame:
        return prices_df.withColumnRenamed("symbol", "name").withColumn(
            "feed", F.lit("prices")
        )

    @staticmethod
    def quotes_of_indicators(indicators_df: DataFrame) -> DataFrame:
        null_cols = {
            name: F.lit(None).cast("double") for name in PRICE_FIELDS if name != "close"
        }
        renamed_df = indicators_df.withColumnsRenamed(
            {"series_id": "name", "value": "close"}
        )
        return renamed_df.withColumns(
            {
                **null_cols,
                "volume": F.lit(None).cast("long"),
                "feed": F.lit("indicators"),
            }
        )

    def merge(self, quotes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge a batch of downloads and return the affected series and symbols."""
        return self._write(self.days.merge_months(quotes_df, roll_up))

    def upsert(self, quotes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Recompute the months in ``quotes_df`` and return the affected series and symbols.

        ``quotes_df`` must contain all current daily records for those months.
        """
        return self._write(roll_up(quotes_df, self.KEYS))

    def _write(self, monthly_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        written_df = self.table.upsert(monthly_df)
        levels_df = _select_feed(written_df, "indicators", "series_id")
        bars_df = _select_feed(written_df, "prices", "symbol")
        return levels_df.select("series_id"), bars_df.select("symbol")

    def panel_of(self, pairs_df: DataFrame, rules: PanelConfig) -> DataFrame:
        """Build the full panel for the given pairs, reading only the monthly rows for their series and symbols."""
        indicator_bars_df = self._months_of(pairs_df, "indicators", "series_id")
        levels_df = indicator_bars_df.select(
            "series_id", "period", F.col("px_avg_close").alias("indicator")
        )
        bars_df = fill_bars_and_add_returns(
            self._months_of(pairs_df, "prices", "symbol"), fill=rules.fill
        )
        return assemble_panel(pairs_df, levels_df, bars_df, rules)

    def _months_of(self, pairs_df: DataFrame, feed: str, key_col: str) -> DataFrame:
        keys_df = pairs_df.select(F.col(key_col).alias("name")).distinct()
        return _select_feed(
            self.table.lookup(
                keys_df,
                (F.col("feed") == feed) & build_pushdown_filter(keys_df, "name"),
            ),
            feed,
            key_col,
        )


def _select_feed(monthly_df: DataFrame, feed: str, key_col: str) -> DataFrame:
    return (
        monthly_df.where(F.col("feed") == feed)
        .drop("feed")
        .withColumnRenamed("name", key_col)
    )


def start_monthly_bars_stream(
    prices_df: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    start_date: DateLike | None = START_DATE,
) -> StreamingQuery:
    """Start a query that upserts each batch's changed bars into :func:`bars_table` at ``output``."""
    spark = prices_df.sparkSession
    filtered_df = filter_since(prices_df, "ts", start_date)
    day_store = DayStore(spark, f"{output}/days", PRICES_SCHEMA, SYMBOL)
    bars = bars_table(spark, output)
    return for_each_batch(
        filtered_df,
        lambda batch_df: bars.upsert(day_store.merge_months(batch_df, roll_up)),
        output,
        trigger_interval,
    )


@query
def stream_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily prices into monthly bars, updating past months for late-arriving data and corrections."""
    output = make_work_path(spark, "bars")
    start_monthly_bars_stream(
        replay(LandingZone(spark, data_dir), "prices"), output
    ).awaitTermination()
    return bars_table(spark, output).read()
