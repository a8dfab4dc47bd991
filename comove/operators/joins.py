"""Calendar-month joins and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.functions.calendar import to_month

SALT = "_slot"

# Cap the number of salted keys to bound the broadcast. Any key beyond the cap has under 1/4096 of the rows.
MAX_HOT_KEYS = 4096
MIN_HOT_ROWS = 32

# Keys are hashed into at most this many date ranges to bound the broadcast.
_MAX_RANGES = 1 << 20


def align_join(
    left: DataFrame,
    right: DataFrame,
    left_ts: str,
    right_ts: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Inner join two monthly tables on the calendar month and the keys in ``on``.

    The day is ignored and no lag is applied: an observation dated the 1st describes its own month and matches
    the bar dated the 31st. Both dates become ``period``. Months are kept even if their values are missing.
    """

    def truncate_to_month(df: DataFrame, ts_col: str) -> DataFrame:
        return df.withColumn(ts_col, to_month(ts_col)).withColumnRenamed(
            ts_col, "period"
        )

    return truncate_to_month(left, left_ts).join(
        truncate_to_month(right, right_ts), [*on, "period"]
    )


def prefilter_by_date_range(
    df: DataFrame, targets: DataFrame, keys: Sequence[str], day: Column
) -> DataFrame:
    """Drop most rows whose ``day`` is outside their key's date range in ``targets``, without shuffling ``df``.

    This only reduces the input to an exact step. Every row whose key and day are in ``targets`` is kept, but
    false positives are possible.
    """
    bucket = F.pmod(F.xxhash64(*keys), _MAX_RANGES)
    ranges = targets.groupBy(bucket.alias("_bucket")).agg(
        F.min(day).alias("_first"), F.max(day).alias("_last")
    )
    is_in_range = (bucket == F.col("_bucket")) & day.between(
        F.col("_first"), F.col("_last")
    )
    return df.join(F.broadcast(ranges), is_in_range, "left_semi")


class HotKeys:
    """The most frequent values of ``key`` in ``rows``, each split into salt buckets.

    A key with n rows gets about sqrt(n) buckets. This balances the two costs of salting: the task that replicates
    the key's lookup rows to all buckets, and the task that joins one bucket. Other keys always get salt 0
    and are never replicated. Rows are counted in multiples of ``unit``, for joins with a low per-row cost.
    If ``counted`` is set, ``rows`` is already aggregated to one row per key, with the row count in ``count``.
    """

    def __init__(self, rows: DataFrame, key: str, unit: int = 1, counted: bool = False):
        self.key = key
        counts = rows if counted else rows.groupBy(key).count()
        hot_keys = (
            counts.where(F.col("count") >= MIN_HOT_ROWS * unit)
            .orderBy(F.desc("count"), key)
            .limit(MAX_HOT_KEYS)
        )
        self._slots = F.broadcast(
            hot_keys.select(key, F.ceil(F.sqrt(F.col("count") / unit)).alias(SALT))
        )

    def scatter(self, df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Assign each row a salt bucket by hashing ``hash_cols``, which keeps task retries deterministic."""
        salt = F.pmod(F.xxhash64(*hash_cols), F.coalesce(SALT, F.lit(1)))
        return df.join(self._slots, self.key, "left").withColumn(SALT, salt)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        salts = F.sequence(F.lit(0), F.coalesce(SALT, F.lit(1)) - 1)
        return df.join(self._slots, self.key, "left").withColumn(SALT, F.explode(salts))


def salted_join(
    skewed: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    spread_by: Sequence[str],
    on: Sequence[str] = (),
    where: Sequence[Column] = (),
    how: str = "inner",
) -> DataFrame:
    """Inner, left or semi join a skewed table to one with few rows per key, such as a monthly history.

    Rows match on the hot key, the columns in ``on`` and the predicates in ``where``. Neither side is ever broadcast:
    the planner's size estimates ignore replication, and a broadcast would put all replicas of a hot key in one task.
    """
    aliases = {name: f"_partner_{name}" for name in (hot_keys.key, SALT, *on)}
    replicated = hot_keys.replicate(lookup).withColumnsRenamed(aliases).hint("merge")
    conditions = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    return (
        hot_keys.scatter(skewed, spread_by)
        .join(replicated, [*conditions, *where], how)
        .drop(SALT, *aliases.values())
    )
