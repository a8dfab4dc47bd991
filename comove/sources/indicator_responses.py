"""Parsing of raw responses from the statistics service: JSON with a list of dated observations.

::

    {"units": "percent", "observations": [{"date": "2026-04-01", "value": "4.2"}]}

Other fields are ignored. Parsing is case-sensitive and does not trim whitespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comove.functions.text import parse_strict_date, strict_number
from comove.operators.downloads import get_latest_records
from comove.sources.rejects import body_rejection_reason

# Placeholders that the service sends for a missing value.
NULL_MARKERS = ("", ".")

_RESPONSES_SCHEMA = "array<struct<observations: array<struct<date: string, value: string>>, _seal: string>>"
_RAW_OBSERVATIONS_SCHEMA = "observations array<string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_indicator_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per observation, or a single row with ``item_no`` 0 if the body is rejected.

    A rejected row has a ``reason`` and its ``raw_text``. An accepted row has ``ts`` and a nullable ``value``.
    Responses are parsed in the scan stage, so their bodies are never shuffled.
    """
    fields = F.col("item.fields")
    raw_text = F.col("item.text")
    reason = (
        F.when(fields.isNull(), body_rejection_reason(raw_text))
        .when(F.isnull("ts"), "bad_date")
        .when(F.isnull("value") & ~fields["value"].isin(*NULL_MARKERS), "bad_value")
    )
    typed = _explode_observations(responses).withColumns(
        {
            "ts": parse_strict_date(fields["date"]),
            "value": strict_number(fields["value"]),
        }
    )
    return typed.withColumn("reason", reason).select(
        "response_id",
        "fetched_at",
        F.when(fields.isNull(), 0).otherwise(F.col("index") + 1).alias("item_no"),
        "reason",
        F.when(F.isnotnull("reason"), raw_text).alias("raw_text"),
        "series_id",
        "ts",
        "value",
    )


def _explode_observations(responses: DataFrame) -> DataFrame:
    """Explode observations into ``item`` structs of ``fields`` and ``text``. An invalid body gives one with null fields.

    Spark's JSON parser tolerates two errors that must be rejected. It ignores content after the first value, so the
    body is wrapped in an array and followed by a sentinel, which is the second element only if there is no trailing
    content. It also parses a malformed string as a null field, which is detected by parsing the observations again
    as raw text, where it fails.
    """
    sentinel = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    parsed = responses.withColumns(
        {
            "replies": F.from_json(
                wrapped_body, _RESPONSES_SCHEMA, _STRICT_JSON_OPTIONS
            ),
            "texts": F.from_json(
                "body", _RAW_OBSERVATIONS_SCHEMA, _STRICT_JSON_OPTIONS
            )["observations"],
        }
    )
    observations = F.get("replies", 0)["observations"]
    is_valid = (
        (F.get("replies", 1)["_seal"] == sentinel)
        & (F.size("texts") == F.size(observations))
        & F.forall(observations, F.isnotnull)
    )
    observation_items = F.arrays_zip(
        observations.alias("fields"), F.col("texts").alias("text")
    )
    fallback_items = F.array(
        F.struct(F.lit(None).alias("fields"), F.col("body").alias("text"))
    )
    with_items = parsed.withColumn(
        "items", F.when(is_valid, observation_items).otherwise(fallback_items)
    )
    # With an inner explode, the optimizer would infer a non-empty filter that parses every body again.
    items = with_items.select(
        "series_id",
        "fetched_at",
        "response_id",
        F.posexplode_outer("items").alias("index", "item"),
    )
    return items.where(F.isnotnull("index"))


def accepted_observations(parsed: DataFrame) -> DataFrame:
    """Return the latest valid row per series and date, breaking ties by highest ``response_id``, then ``item_no``."""
    candidates = parsed.where(F.isnull("reason")).select(
        "series_id", "ts", "value", "fetched_at", "response_id", "item_no"
    )
    return get_latest_records(
        candidates, ["series_id", "ts"], tiebreak=["response_id", "item_no"]
    ).drop("item_no")
