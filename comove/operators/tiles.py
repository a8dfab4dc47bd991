"""Cutting the comparison of two sets into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.operators.reshape import union_with_label
from comove.workspace import materialize

TILE_KEYS = ("tile_row", "tile_column")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    size: int,
) -> tuple[DataFrame, DataFrame]:
    """Add the ``TILE`` columns to both sides, so that a left and a right row of a group share exactly one tile.

    Each side of a group is hashed into strips of about ``size`` rows, and copied once per strip of the other
    side. So no task gets a whole group, however large, and a small group stays a single tile. Groups that
    lack one side are dropped.
    """
    members = union_with_label(
        {"tile_row": left.select(*on), "tile_column": right.select(*on)}, "_axis"
    )
    strips = members.groupBy(*on).agg(
        *(
            F.ceil(F.count_if(F.col("_axis") == axis) / size).alias(axis)
            for axis in TILE_KEYS
        )
    )
    # As a written table this is broadcast only if small; otherwise adaptive execution splits skewed groups.
    strips = materialize(strips.where(F.least(*TILE_KEYS) > 0), "tile-strips")

    def place(
        side: DataFrame, member: str, own_axis: str, other_axis: str
    ) -> DataFrame:
        return (
            side.join(strips, list(on))
            .withColumn(own_axis, F.pmod(F.xxhash64(member), F.col(own_axis)))
            .withColumn(
                other_axis, F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
            )
        )

    return place(left, left_id, *TILE_KEYS), place(
        right, right_id, *reversed(TILE_KEYS)
    )
