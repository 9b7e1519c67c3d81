"""Observation records on the wire: keyed UTF-8 JSON messages.

``encode_value`` and ``decode_value`` are inverses for every record: nulls are
written out, so a decoded message has the same 14 columns as the record that
was encoded.  Decoding is permissive: unknown fields are ignored, a missing or
mistyped field is null, and a value that is not a JSON object gives a record
whose columns are all null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow import schema


def record_struct() -> Column:
    return F.struct(*[F.col(c) for c in schema.OBSERVATION_COLUMNS])


def encode_value(record: Column | None = None) -> Column:
    """UTF-8 JSON bytes of the 14-column record, null fields written out."""
    record = record if record is not None else record_struct()
    return F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8")


def encode_key(city: Column) -> Column:
    """The message key: the city's UTF-8 name."""
    return F.encode(city, "UTF-8")


def decode_value(value: Column) -> Column:
    """The record struct parsed from message bytes; null for a null or empty value."""
    return F.from_json(value.cast("string"), schema.OBSERVATION)
