"""Profiling of the payload keys that producers send, to detect schema drift and badly populated fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.payments.wire import WIRE_KEYS

# Matches the next JSON member if its value is a non-empty string without escapes. Group 1 ends at its opening quote.
_PLAIN_JSON_MEMBER_PATTERN = r'\G([{,]\s*"[^"\\]*"\s*:\s*")[^"\\\x00-\x1f]+"'
# Matches a double- or single-quoted JSON string, capturing the opening quote and the remainder separately.
_JSON_STRING_PATTERN = r"""(?s)(")((?:[^"\\]++|\\.)*+"?)|(')((?:[^'\\]++|\\.)*+'?)"""
_STRING_MARKER = "s"


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Profile each top-level key: whether it is declared, message counts by kind of value, and first-seen time.

    A key that is duplicated within a message is counted once, using its last value.
    """
    # Parsed as strings, 12 and "12" are identical. Prefix every JSON string with a marker to distinguish them.
    marked_json = F.regexp_replace(
        "shape", _JSON_STRING_PATTERN, f"$1$3{_STRING_MARKER}$2$4"
    )
    entries = (
        _count_payload_shapes(messages)
        .withColumn("object", F.from_json(marked_json, "map<string,string>"))
        .select(
            "messages",
            "first_seen",
            F.explode_outer(_deduplicate_map_keys(F.col("object"))),
        )
        .where(F.col("key").isNotNull())
    )
    wire_key = F.substr("key", F.lit(len(_STRING_MARKER) + 1))
    value = F.col("value")

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("messages")).otherwise(0))

    return entries.groupBy(
        wire_key.alias("wire_key"), wire_key.isin(*WIRE_KEYS).alias("declared")
    ).agg(
        F.sum("messages").alias("messages"),
        count_messages_if(value.isNull()).alias("null_values"),
        count_messages_if(value == _STRING_MARKER).alias("empty_values"),
        count_messages_if(~value.startswith(_STRING_MARKER)).alias("non_text_values"),
        F.min("first_seen").alias("first_seen"),
    )


def _count_payload_shapes(messages: DataFrame) -> DataFrame:
    """Mask plain string values and count messages per ``shape``. Most payloads share a shape, which is parsed once."""
    shape = F.regexp_replace(
        F.col("payload").cast("string"), _PLAIN_JSON_MEMBER_PATTERN, '$1x"'
    )
    return messages.groupBy(shape.alias("shape")).agg(
        F.count("*").alias("messages"), F.min("logged_at").alias("first_seen")
    )


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last value per key, as ``from_json`` retains duplicates. Only the rare affected maps are searched."""
    keys = F.map_keys(map_col)
    values = F.map_values(map_col)
    distinct_keys = F.array_distinct(keys)
    last_values = F.transform(
        distinct_keys,
        lambda key: F.element_at(
            values, -F.array_position(F.reverse(keys), key).cast("int")
        ),
    )
    return F.when(
        F.size(distinct_keys) < F.size(keys),
        F.map_from_arrays(distinct_keys, last_values),
    ).otherwise(map_col)
