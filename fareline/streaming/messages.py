"""Trip messages: the JSON value layout, encoding for publishing, and parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fareline.functions.casts import nan_to_null, parse_timestamp

# Fields of a trip message value and the types they parse to.
TRIP_MESSAGE_SCHEMA = StructType(
    [
        StructField("lpep_pickup_datetime", StringType()),
        StructField("lpep_dropoff_datetime", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("tip_amount", DoubleType()),
    ]
)

TRIP_FIELDS = [f.name for f in TRIP_MESSAGE_SCHEMA.fields]

# The record layout of a topic.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("timestampType", IntegerType()),
    ]
)


def _text_time(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a zoneless timestamp, as written (no session time zone involved)."""
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)


def encode_trip_message(df: DataFrame) -> Column:
    """UTF-8 JSON bytes of the seven published fields of a green trip row.

    Missing passenger counts are sent as 0; NaN and NULL numbers as JSON
    null.  No field is ever omitted.
    """
    payload = F.struct(
        _text_time(F.col("lpep_pickup_datetime")).alias("lpep_pickup_datetime"),
        _text_time(F.col("lpep_dropoff_datetime")).alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.coalesce(F.col("passenger_count").cast("bigint"), F.lit(0).cast("bigint")).alias("passenger_count"),
        nan_to_null(F.col("trip_distance").cast("double")).alias("trip_distance"),
        nan_to_null(F.col("tip_amount").cast("double")).alias("tip_amount"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary")


# JSON value kinds accepted for each field type.
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_KINDS = _INTEGER_KINDS + ["FLOAT", "DOUBLE"]


def _field(v: Column, name: str, dtype) -> Column:
    path = f"$.{name}"
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    if isinstance(dtype, IntegerType):
        ok = kind.isin(_INTEGER_KINDS)
        typed = F.try_variant_get(v, path, "int")
    elif isinstance(dtype, DoubleType):
        ok = kind.isin(_NUMBER_KINDS) | kind.startswith("DECIMAL")
        typed = F.try_variant_get(v, path, "double")
    else:
        ok = kind == "STRING"
        typed = F.try_variant_get(v, path, "string")
    return F.when(ok, typed)


def _decode_by_field(text: Column) -> Column:
    """Field-by-field decoding through a parsed JSON value; slower, but a bad field spoils only itself."""
    v = F.try_parse_json(text)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    fields = [F.when(is_object, _field(v, f.name, f.dataType)).alias(f.name) for f in TRIP_MESSAGE_SCHEMA.fields]
    return F.struct(*fields)


def _is_date_text(found: Column) -> Column:
    """Whether text starts like ``2021-01-31``, as no number, list or object in JSON does."""
    dashes = (F.substring(found, 5, 1) == "-") & (F.substring(found, 8, 1) == "-")
    return dashes & F.substring(found, 1, 1).between("0", "9")


def decode_trip_message(value: Column) -> Column:
    """The struct of trip fields in a message value.

    A NULL value, or text that is not a JSON object (say, truncated), gives
    all-NULL fields; a missing field, a JSON null or a number of the wrong
    kind (``74.0`` or ``"74"`` for an integer) gives NULL in that field
    only.  Field names match case-sensitively.

    Messages are read with ``from_json``, which is fast but drops the whole
    record when one field has the wrong kind, keeps numbers and objects as the
    text of a text field, and reads ``"NaN"`` as a number.  Records that come out
    empty, or with a value that may be such a one, are decoded again field by field.
    """
    text = value.cast("string")
    fast = F.from_json(text, TRIP_MESSAGE_SCHEMA, {"mode": "PERMISSIVE"})
    empty, doubtful = F.lit(True), F.lit(False)
    for f in TRIP_MESSAGE_SCHEMA.fields:
        found = fast[f.name]
        empty = empty & found.isNull()
        if isinstance(f.dataType, StringType):
            doubtful = doubtful | ~F.coalesce(_is_date_text(found), F.lit(True))
        elif isinstance(f.dataType, DoubleType):
            doubtful = doubtful | F.coalesce(F.isnan(found) | (F.abs(found) == float("inf")), F.lit(False))
    return F.when(fast.isNull() | empty | doubtful, _decode_by_field(text)).otherwise(fast)


def parse_trip_messages(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelope rows to typed trip fields, one row per envelope row; works on streams and batches."""
    parsed = envelopes.select(*(keep or []), decode_trip_message(F.col("value")).alias("__trip"))
    return parsed.select(*(keep or []), *[F.col(f"__trip.{f}").alias(f) for f in TRIP_FIELDS])


def event_time(c: str = "lpep_pickup_datetime") -> Column:
    """A message datetime text as a zoneless timestamp; other text gives NULL."""
    return parse_timestamp(F.col(c))
