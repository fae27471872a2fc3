"""Builds small source folders from hand-written rows, with the real tables' schemas.

All names, amounts and dates in these rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

from oracle_compare import TABLES


def _schemas(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return {name: spark.read.parquet(os.path.join(base, f"{name}.parquet")).schema for name in TABLES}


def _coerce(value, dtype):
    from pyspark.sql import types as T

    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) and isinstance(value, str):
        return datetime.fromisoformat(value)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return [_row(v, dtype.elementType) for v in value]
    return value


def _row(values: dict, schema):
    return tuple(_coerce(values.get(f.name), f.dataType) for f in schema.fields)


def make_source(spark, rows: dict[str, list[dict]]) -> str:
    """Writes every table (empty unless given rows) into a fresh folder and returns it."""
    folder = tempfile.mkdtemp(prefix="marketlens-case-")
    for name, schema in _schemas(spark).items():
        data = [_row(r, schema) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
