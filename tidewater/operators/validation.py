"""Schema validation: compare a frame's nested schema with an expected one, path by path.

A field that is missing or has another type is a mismatch, listed by its dot-separated path
(``Details.Address.City``). Extra fields pass, names match exactly and nullability is ignored. A missing
*value* is not a schema problem: every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """Raised with every mismatched path when a frame does not carry the expected schema."""

    def __init__(self, mismatches: list[tuple[str, str, str | None]]):
        self.mismatches = mismatches
        lines = [f"{p}: expected {e}, found {f if f is not None else 'nothing'}" for p, e, f in mismatches]
        super().__init__("schema mismatch:\n  " + "\n  ".join(lines))


def _type_text(dt: T.DataType) -> str:
    return dt.simpleString()


def _same_type(expected: T.DataType, found: T.DataType) -> bool:
    """Types equal when nullability is ignored."""
    if isinstance(expected, T.StructType) and isinstance(found, T.StructType):
        fields = {f.name: f.dataType for f in found.fields}
        return all(f.name in fields and _same_type(f.dataType, fields[f.name]) for f in expected.fields)
    if isinstance(expected, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(expected.elementType, found.elementType)
    if isinstance(expected, T.MapType) and isinstance(found, T.MapType):
        return _same_type(expected.keyType, found.keyType) and _same_type(expected.valueType, found.valueType)
    return expected == found


def schema_mismatches(found: T.StructType, expected: T.StructType,
                      prefix: str = "") -> list[tuple[str, str, str | None]]:
    """``(path, expected type, found type or None)`` for every expected path that is missing or mistyped.

    A struct present with the wrong fields reports its inner paths; a struct replaced by another type
    reports the struct's own path.
    """
    out: list[tuple[str, str, str | None]] = []
    have = {f.name: f.dataType for f in found.fields}
    for field in expected.fields:
        path = f"{prefix}{field.name}"
        got = have.get(field.name)
        if got is None:
            out.append((path, _type_text(field.dataType), None))
            if isinstance(field.dataType, T.StructType):
                out.extend(schema_mismatches(T.StructType([]), field.dataType, path + "."))
        elif isinstance(field.dataType, T.StructType) and isinstance(got, T.StructType):
            out.extend(schema_mismatches(got, field.dataType, path + "."))
        elif not _same_type(field.dataType, got):
            out.append((path, _type_text(field.dataType), _type_text(got)))
    return out


def assert_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Return ``df`` unchanged, or raise listing every mismatched path."""
    problems = schema_mismatches(df.schema, expected)
    if problems:
        raise SchemaMismatch(problems)
    return df


def empty_like(df: DataFrame) -> DataFrame:
    """No rows and exactly ``df``'s schema; the optimizer folds it to an empty relation without a scan."""
    return df.where(F.lit(False))
