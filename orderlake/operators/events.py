"""Order events on the stream: encoding, decoding, splitting and error routing.

Payloads are classified by JVM regular expressions and Spark's JSON parser;
nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.json import (
    ORDER_FIELDS,
    members,
    order_id_is_text,
    shape,
    split_objects,
)
from orderlake.functions.numbers import parse_amount

# Reasons a record is set aside, in the order they are tested.
UNPARSEABLE = "unparseable"
NESTED = "nested"
NO_ORDER_ID = "no_order_id"


def error_reason(data: str | Column, shape_col: Column | None = None) -> Column:
    """Why a payload cannot become an order, or null when it can: not one
    complete JSON object, a member that is an object or array, or no non-empty
    order_id string; the first that applies."""
    s = shape(data) if shape_col is None else shape_col
    return (F.when(s == "unparseable", F.lit(UNPARSEABLE))
            .when(s == "nested", F.lit(NESTED))
            .when(~order_id_is_text(data), F.lit(NO_ORDER_ID)))


def with_reason(df: DataFrame, data: str = "data") -> DataFrame:
    """Adds the error reason column (null for good records)."""
    return df.withColumn("reason", error_reason(data))


def route_errors(df: DataFrame, data: str = "data") -> tuple[DataFrame, DataFrame]:
    """Splits records into (good, bad): bad ones carry a reason, good ones go on.
    Every record lands in exactly one of the two."""
    tagged = with_reason(df, data)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def order_members(df: DataFrame, data: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """The order fields of each payload as text columns, beside the columns to
    keep. Each payload is parsed once."""
    return computed_once(df.select(*keep, F.col(data).alias("_payload")), _members=members("_payload")).select(*keep, "_members.*")


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once for each row, however often later steps use them. Spark copies a plain
    column's expression into every filter on it, once for each time that the filter reads it; it leaves the rows of a
    generator as they are."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def decode_events(df: DataFrame, data: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parses each payload into order columns. decoded is true when the payload
    is one complete JSON object; for others every field is null. Text fields are
    the top-level members as sent; amount is a double from a number or numeric
    text, else null."""
    decoded = df.select(*keep, shape(data).isin("flat", "nested").alias("decoded"), F.col(data).alias("_data"))
    objects = decoded.withColumn("_data", F.when(F.col("decoded"), F.col("_data")))
    return order_members(objects, "_data", (*keep, "decoded")).withColumn("amount", parse_amount("amount"))


def good_orders(df: DataFrame, data: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """Records that can become orders (flat object with a non-empty order_id
    string), with their members as text columns."""
    return order_members(df.where((shape(data) == "flat") & order_id_is_text(data)), data, keep)


def encode_events(df: DataFrame, key: str = "category", fields=ORDER_FIELDS) -> DataFrame:
    """(key, value) messages: value is the order as a JSON object with every
    field present (nulls as JSON null), amount a number and the event time as
    ISO 8601 text with six fraction digits."""
    value = F.to_json(
        F.struct(*[F.col(f) for f in fields]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def split_bodies(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ("object_key",)) -> DataFrame:
    """One row per top-level JSON object of each delivered body, with its
    1-based ordinal, exact text and complete=true; leftover text (a cut-off
    object or stray text) gives a row with complete=false. Empty bodies give no
    rows."""
    return (df.select(*keep, F.posexplode(split_objects(body)).alias("pos", "piece"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("ordinal"),
                    F.col("piece.record").alias("record"), F.col("piece.complete").alias("complete")))
