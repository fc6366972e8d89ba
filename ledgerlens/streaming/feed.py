"""The raw order topic: decode, normalise, drop the deny list, quarantine.

A message's value is a JSON string holding an order line as a JSON object
keyed by export headers, or (from some producers) the plain object. Values
that are null, empty or not a JSON object (for example truncated text) are
malformed: they go to quarantine with their position and never stop the
stream. Field names are normalised (lower case, spaces as '_'), so ``ROW ID``
and ``Row ID`` are the same field. All of this is stateless, so it runs
unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.names import normalize_key, normalize_name
from ledgerlens.functions.numbers import text_to_double, text_to_long
from ledgerlens.operators.columns import ORDER_DENY_LIST
from ledgerlens.sources.json_codec import ORDER_EXPORT_HEADERS, decode_fields, object_fields, typed_value, typed_values

# Fields the clean stage keeps as typed columns; every other surviving field
# goes to ``extra`` as text.
KEPT_FIELDS = ("row_id", "postal_code", "sales")


def with_fields(messages: DataFrame) -> DataFrame:
    """Add ``_fields``: the decoded object as map<string,string> with
    normalised names; null for malformed messages."""
    return messages.withColumn("_fields", decode_fields(F.col("value"), normalize_key))


def with_clean_fields(messages: DataFrame) -> DataFrame:
    """As ``with_fields`` for the cleaned topic, whose values are plain JSON
    objects with names already normalised; anything else is malformed."""
    return messages.withColumn("_fields", object_fields(F.col("value")))


def _typed(fields):
    """row_id, postal_code, sales and extra from a normalised field map."""
    dropped = set(ORDER_DENY_LIST) | set(KEPT_FIELDS)
    return [
        text_to_long(fields["row_id"]).alias("row_id"),
        text_to_double(fields["postal_code"]).alias("postal_code"),
        text_to_double(fields["sales"]).alias("sales"),
        F.map_filter(fields, lambda k, v: ~k.isin(*sorted(dropped))).alias("extra"),
    ]


def clean_records(decoded: DataFrame) -> DataFrame:
    """One row per well-formed message: partition, offset, timestamp, typed row_id,
    postal_code and sales, and ``extra`` with the other fields not on the deny
    list (empty when none)."""
    fields = F.col("_fields")
    return decoded.where(fields.isNotNull()).select("partition", "offset", "timestamp", *_typed(fields))


def stage_rows(decoded: DataFrame) -> DataFrame:
    """Every decoded message as one row of the clean stage's output: kind
    'clean' rows carry the typed fields, ``extra`` and the JSON message for
    the next topic; kind 'quarantine' rows carry the raw value. Both keep the
    message's timestamp."""
    fields = F.col("_fields")
    typed = decoded.select("partition", "offset", "timestamp", "value", fields.isNotNull().alias("_ok"), *_typed(fields))
    message = F.to_json(F.struct(*KEPT_FIELDS, "extra"), {"ignoreNullFields": "false"})
    return typed.select(
        "partition", "offset", "timestamp",
        F.when(~F.col("_ok"), F.col("value")).alias("value"),
        *[F.when(F.col("_ok"), F.col(c)).alias(c) for c in (*KEPT_FIELDS, "extra")],
        F.when(F.col("_ok"), F.lit("1")).alias("key"),
        F.when(F.col("_ok"), message).alias("message"),
        F.when(F.col("_ok"), F.lit("clean")).otherwise(F.lit("quarantine")).alias("kind"),
    )


NUMBERS = {"row_id": "bigint", "postal_code": "double", "sales": "double", "unnamed_0": "bigint"}
LINE_SCHEMA = ", ".join(f"{c} {NUMBERS.get(c, 'string')}" for c in ORDER_EXPORT_HEADERS)


def order_line_versions(messages: DataFrame) -> DataFrame:
    """Every message as one version of an order line: all columns of the export,
    null where the field is missing or of another JSON type, with the message's
    place and timestamp. Malformed messages keep their ``value`` instead."""
    decoded = messages.withColumn("_values", typed_values(F.col("value"), normalize_key))
    values = F.col("_values")
    columns = [typed_value(values[normalize_name(header)], NUMBERS.get(c, "string")).alias(c) for c, header in ORDER_EXPORT_HEADERS.items()]
    return decoded.select(
        *columns, "partition", "offset", "timestamp", F.when(values.isNull(), F.col("value")).alias("value"),
        F.when(values.isNull(), "quarantine").otherwise("clean").alias("kind"),
    )
