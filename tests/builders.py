"""Build small raw tables from a few hand-written rows; unset columns are NULL."""

from __future__ import annotations

import decimal

from ledgerloom.sources import RAW_SCHEMAS, SHARED_SCHEMAS, Sources
from ledgerloom.plans.staging import Staging


def _coerce(value, dtype):
    if value is None:
        return None
    if dtype.typeName() == "decimal":
        return decimal.Decimal(str(value))
    return value


def table(spark, name, rows):
    schema = RAW_SCHEMAS.get(name) or SHARED_SCHEMAS[name]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark, **tables) -> Sources:
    return Sources.from_frames(spark, {name: table(spark, name, rows) for name, rows in tables.items()})


def staging(spark, **tables) -> Staging:
    return Staging(sources(spark, **tables))
