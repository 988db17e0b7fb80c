"""Column helpers for shaping change values: wire text, keys, documents.

All helpers build native Spark expressions, so they run inside whole-stage
code generation over whole tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.hashing import string_hash

WIRE_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSS"
WIRE_DATE = "yyyy-MM-dd"
NULL_TEXT = "_NULL_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- wire text


def wire_string(col: Column | str, dtype: T.DataType) -> Column:
    """Render one typed column as the text cell the envelope format carries."""
    c = _col(col)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return F.date_format(c, WIRE_TIMESTAMP)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, WIRE_DATE)
    if isinstance(dtype, T.BinaryType):
        return F.regexp_replace(F.base64(c), r"[\r\n]", "")
    if isinstance(dtype, T.StructType | T.ArrayType | T.MapType):
        return F.to_json(c)
    # Integers and decimals cast to plain text; booleans to true/false.
    return c.cast("string")


def to_wire_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Render the given (default: all) columns of ``df`` as wire text."""
    wanted = set(columns) if columns is not None else set(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[wire_string(name, types[name]).alias(name) if name in wanted else F.col(name) for name in df.columns]
    )


WIRE_TYPES = {
    T.LongType: "long",
    T.IntegerType: "int",
    T.ShortType: "int",
    T.ByteType: "int",
    T.StringType: "string",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.BooleanType: "boolean",
    T.DateType: "date",
    T.TimestampType: "datetime",
    T.TimestampNTZType: "datetime",
    T.BinaryType: "binary",
    T.DecimalType: "decimal",
}


def wire_type(dtype: T.DataType) -> str:
    """Envelope field type name for a Spark type."""
    for spark_type, name in WIRE_TYPES.items():
        if isinstance(dtype, spark_type):
            return name
    if isinstance(dtype, T.ArrayType):
        return "jsonarray"
    return "jsonobject"


# ---------------------------------------------------------- normalisation


def normalize_text(col: Column | str) -> Column:
    """``_NULL_`` becomes NULL; otherwise leading and trailing white space is removed."""
    c = _col(col)
    return F.when(c == F.lit(NULL_TEXT), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(c, r"^\s+|\s+$", "")
    )


def plain_decimal_text(col: Column | str) -> Column:
    """Decimal as plain text without trailing fraction zeros (12.50 -> 12.5, 12.00 -> 12)."""
    text = _col(col).cast("string")
    no_zeros = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(no_zeros, r"\.$", "")


# ------------------------------------------------------------------- keys


def md5_prefix(col: Column | str, length: int) -> Column:
    """First ``length`` characters of the lower-case hex MD5 of the text."""
    return F.substring(F.md5(_col(col).cast("string")), 1, length)


def key_sub(col: Column | str, n: int) -> Column:
    """First ``n`` characters, the last ``-n`` when negative, or all of a shorter text."""
    text = _col(col).cast("string")
    if n >= 0:
        return F.substring(text, 1, n)
    return F.when(F.length(text) <= -n, text).otherwise(F.substring(text, n, -n))


def int32_abs(col: Column) -> Column:
    """``abs`` with 32-bit wrap-around: the smallest int stays itself."""
    return F.when(col == F.lit(-(2**31)), col).otherwise(F.abs(col))


def key_mod(col: Column, n: int) -> Column:
    """Remainder keeping the dividend's sign."""
    return col % F.lit(n)


def hash_bucket(col: Column | str, buckets: int, width: int | None = None) -> Column:
    """``abs(hash(text)) mod buckets`` with the compatible string hash, as text.

    With ``width`` the bucket is left-padded with zeros to that many digits.
    """
    bucket = key_mod(int32_abs(string_hash(col)), buckets).cast("string")
    return F.lpad(bucket, width, "0") if width else bucket


def row_key(*parts: Column | str) -> Column:
    """Concatenate key parts with no separator; NULL if any part is NULL."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def md5_row_key(id_col: Column | str, prefix_length: int = 4) -> Column:
    """``<md5 prefix>_<id text>``, the usual salted wide-column row key."""
    text = _col(id_col).cast("string")
    return row_key(md5_prefix(text, prefix_length), "_", text)


def document_id(columns: Sequence[str]) -> Column:
    """Join key values with ``_``; a random id when no key columns are given."""
    if not columns:
        return F.expr("uuid()")
    parts = [F.col(c).cast("string") for c in columns]
    complete = parts[0].isNotNull()
    for p in parts[1:]:
        complete = complete & p.isNotNull()
    return F.when(complete, F.concat_ws("_", *parts))


def nest_json(fields: dict, ignore_nulls: bool = False) -> Column:
    """Build a JSON document from a nested dict of output names to columns."""

    def build(spec: dict) -> Column:
        return F.struct(*[(build(v) if isinstance(v, dict) else _col(v)).alias(k) for k, v in spec.items()])

    return F.to_json(build(fields), {"ignoreNullFields": str(ignore_nulls).lower()})


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object (false for NULL)."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False))


def select_json(text: Column, names: Sequence[str]) -> Column:
    """The named fields of a JSON object as a struct for :func:`nest_json`; missing ones are NULL, as is a NULL text."""
    value = F.try_parse_json(text)
    fields = F.struct(*[F.try_variant_get(value, f"$['{name}']", "variant").alias(name) for name in names])
    return F.when(text.isNotNull(), fields)
