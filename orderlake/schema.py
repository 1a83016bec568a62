"""Schemas of the order feeds and of the clean order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Columns of a batch export, in file order, all read as text.
BATCH_COLUMNS = (
    "order_id", "customer_id", "name", "item", "category", "amount", "city",
    "payment_method", "timestamp", "store_id", "restaurant", "promo_code", "notes",
)

BATCH_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in BATCH_COLUMNS])

# Order fields shared by both feeds.
ORDER_COLUMNS = BATCH_COLUMNS[:11]

# The clean order table: data columns, then the load stamp and the partition columns.
CLEAN_TYPES = {
    "order_id": "string", "customer_id": "string", "name": "string", "item": "string",
    "category": "string", "amount": "double", "city": "string", "payment_method": "string",
    "timestamp": "timestamp_ntz", "store_id": "string", "restaurant": "string",
    "processed_at": "timestamp", "input_source": "string", "load_id": "string",
}

# Lineage tags of the two feeds.
BATCH_TAG = "batch_manual"
STREAM_TAG = "stream_kinesis"


def conform(df: DataFrame, types: dict[str, str] = CLEAN_TYPES, keep_extra: bool = True) -> DataFrame:
    """Selects the canonical columns by name with their types, null where a
    column is missing; extra columns follow as they are when keep_extra."""
    cols = [
        (F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c)
        for c, t in types.items()
    ]
    extra = [F.col(c) for c in df.columns if c not in types] if keep_extra else []
    return df.select(*cols, *extra)
