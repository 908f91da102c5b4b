"""Small helpers for operators that pass Arrow batches through Python."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import types as T


def with_fields(schema: T.StructType, new: Mapping[str, T.DataType]) -> T.StructType:
    """``schema`` with the fields of ``new`` at its end; a field of the same
    name, in any case, gives way to the new one."""
    names = {name.lower() for name in new}
    kept = [field for field in schema.fields if field.name.lower() not in names]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in new.items()])


def with_arrays(batch: pa.RecordBatch, new: Mapping[str, pa.Array], drop: tuple[str, ...] = ()) -> pa.RecordBatch:
    """The batch that :func:`with_fields` describes, without the columns ``drop``."""
    gone = {name.lower() for name in (*new, *drop)}
    kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name.lower() not in gone}
    return pa.RecordBatch.from_pydict({**kept, **new})

