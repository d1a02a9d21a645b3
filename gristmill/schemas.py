"""Declared schemas. Nothing is inferred from values."""

from __future__ import annotations

import json

from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

from gristmill.functions.observations import INDICATORS, NUMERIC_FIELDS, OBSERVATION_FIELDS
from gristmill.functions.stations import STATION_FIELDS

_NUMERIC_TYPES = {name: (DoubleType() if kind == "double" else IntegerType())
                  for name, _, _, kind, _ in NUMERIC_FIELDS}


def _observation_type(name: str):
    if name in _NUMERIC_TYPES:
        return _NUMERIC_TYPES[name]
    if name in INDICATORS:
        return BooleanType()
    return StringType()


# The 40-field enriched observation: ten station strings, then the observation fields.
ENRICHED_SCHEMA = StructType(
    [StructField(n, StringType(), False) for n in STATION_FIELDS]
    + [StructField(n, _observation_type(n), False) for n in OBSERVATION_FIELDS]
)
ENRICHED_COLUMNS = [f.name for f in ENRICHED_SCHEMA.fields]

# Raw line tables: one row per line of a file, numbered from 1.
LINES_SCHEMA = StructType([
    StructField("file", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])

WHOLE_FILE_SCHEMA = StructType([
    StructField("path", StringType(), False),
    StructField("content", BinaryType(), False),
    StructField("modified_at", TimestampNTZType(), True),
])

# The person record of the file-format jobs.
PERSON_SCHEMA = StructType([
    StructField("name", StringType(), False),
    StructField("age", IntegerType(), True),
    StructField("favorite_number", IntegerType(), True),
    StructField("favorite_color", StringType(), True),
])

PERSON_AVRO_SCHEMA = json.dumps({
    "namespace": "example.avro",
    "type": "record",
    "name": "User",
    "fields": [
        {"name": "name", "type": "string"},
        {"name": "age", "type": ["int", "null"]},
        {"name": "favorite_number", "type": ["int", "null"]},
        {"name": "favorite_color", "type": ["string", "null"]},
    ],
})

_AVRO_TYPES = {StringType(): "string", DoubleType(): "double", IntegerType(): "int",
               BooleanType(): "boolean", LongType(): "long"}

# The enriched record as an Avro schema: all 40 fields required, in order.
ENRICHED_AVRO_SCHEMA = json.dumps({
    "namespace": "gristmill.avro",
    "type": "record",
    "name": "NcdcRecord",
    "fields": [{"name": f.name, "type": _AVRO_TYPES[f.dataType]} for f in ENRICHED_SCHEMA.fields],
})

# A newer person reader schema: favorite_number dropped, country added with a default.
PERSON_V2_AVRO_SCHEMA = json.dumps({
    "namespace": "example.avro",
    "type": "record",
    "name": "User",
    "fields": [
        {"name": "name", "type": "string"},
        {"name": "age", "type": ["int", "null"]},
        {"name": "favorite_color", "type": ["string", "null"]},
        {"name": "country", "type": "string", "default": "unknown"},
    ],
})
