"""One schema per table, and the description of each fact feed.

Readers, encoders, decoders and the landing job are all derived from these
definitions, so a feed's fields are written down once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", T.LongType()),
        T.StructField("supplier_id", T.StringType()),
    ]
)

STORE = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("manager", T.StringType()),
    ]
)

PRICE_BAND = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("band", T.IntegerType()),
        T.StructField("band_name", T.StringType()),
        T.StructField("low_price", T.LongType()),
        T.StructField("high_price", T.LongType()),
    ]
)

CURSOR = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("inventory_id", T.LongType()),
        T.StructField("last_update", T.StringType()),
    ]
)

# Sale and stock-movement records as they arrive in files (time as text).
TRANSACTION_FILE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.IntegerType()),
        T.StructField("store_id", T.StringType()),
    ]
)

INVENTORY_FILE = T.StructType(
    [
        T.StructField("inventory_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("quantity_change", T.IntegerType()),
        T.StructField("store_id", T.StringType()),
    ]
)

# The topic envelope: the record's key, event time, map text and attributes.
ENVELOPE = T.StructType(
    [
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("data", T.BinaryType()),
        T.StructField(
            "attributes", T.MapType(T.StringType(), T.ArrayType(T.BinaryType()))
        ),
    ]
)

# Envelope as stored on a topic folder: message metadata plus the envelope.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("message_seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        *ENVELOPE.fields,
    ]
)


@dataclass(frozen=True)
class Fact:
    """A fact feed: its name, id column and prefix, and its file schema."""

    name: str
    id_col: str
    id_prefix: str
    amount_col: str
    file_schema: T.StructType

    @property
    def fields(self) -> list[str]:
        return self.file_schema.names

    @property
    def int_fields(self) -> list[str]:
        return [f.name for f in self.file_schema.fields if isinstance(f.dataType, T.IntegerType)]

    @property
    def landed_columns(self) -> list[str]:
        """Columns of the landed table, in order, before ``event_date``."""
        names = self.fields
        # the time column moves to third place, after the two keys
        rest = [c for c in names if c not in (self.id_col, "product_id", "timestamp")]
        return [self.id_col, "product_id", "timestamp", *rest]

    @property
    def landed_schema(self) -> T.StructType:
        """The landed table: the time as a timestamp, and the day it belongs to."""
        types = {f.name: f.dataType for f in self.file_schema.fields} | {"timestamp": T.TimestampType()}
        fields = [T.StructField(c, types[c]) for c in self.landed_columns]
        return T.StructType([*fields, T.StructField("event_date", T.DateType())])

    @property
    def topic_attribute(self) -> dict[str, str]:
        """Record field -> attribute name (the time is ``event_timestamp``)."""
        return {c: ("event_timestamp" if c == "timestamp" else c) for c in self.fields}


TRANSACTIONS = Fact("transactions", "transaction_id", "T", "quantity", TRANSACTION_FILE)
INVENTORIES = Fact("inventories", "inventory_id", "IN", "quantity_change", INVENTORY_FILE)
FACTS = {f.name: f for f in (TRANSACTIONS, INVENTORIES)}
