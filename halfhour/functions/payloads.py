"""Reading publisher JSON payloads.

Payloads are parsed with ``from_json`` against schemas whose leaves are strings or, for measured values, exact
decimals. A string leaf receives the JSON text of whatever value sits there; a decimal leaf keeps the written digits,
which a string leaf would lose beyond double precision. Quoted numbers read the same as bare ones, absent keys,
JSON ``null`` and unreadable values give NULL. Keys match case-sensitively, unknown keys are skipped without being
materialised, and a repeated key keeps its last value.

A payload that is not valid JSON parses to NULL and therefore yields no records. The parser is streaming,
so only the requested fields are built even for multi-megabyte responses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructField, StructType

DECIMAL = DecimalType(18, 6)
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Key of the record that marks the end of a payload while it is parsed.
END = "_end"


def decimals(*names: str) -> list[tuple[str, DataType]]:
    """Fields of :func:`text_struct` that hold exact decimals."""
    return [(name, DECIMAL) for name in names]


def text_struct(*fields: str | tuple[str, DataType]) -> StructType:
    """Struct whose plain fields are strings; ``(name, type)`` pairs nest further."""
    out = []
    for f in fields:
        if isinstance(f, tuple):
            out.append(StructField(f[0], f[1]))
        else:
            out.append(StructField(f, StringType()))
    return StructType(out)


def array_of(struct: StructType) -> ArrayType:
    return ArrayType(struct)


def _parsed(payload: Column, element: DataType, mark: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the payload parsed as the first element of an array, in front of ``mark``.

    Exactly one JSON value gives two elements with the mark as the second. A payload that closes the array itself, or has
    text after its value, doesn't. The payload is parsed once: ``use`` gets it as a lambda's variable, since an expression
    that is used twice would be parsed twice.
    """
    values = F.from_json(F.concat(F.lit("["), payload, F.lit(","), mark, F.lit("]")), ArrayType(element), STRICT)
    return F.transform(F.array(values), use)[0]


def _length(payload: Column) -> Column:
    """What marks the end of a payload: its own length, which no payload has after its value by chance."""
    return F.octet_length(payload).cast("string")


def is_json(payload: Column) -> Column:
    """Whether the payload is exactly one valid JSON value; false for NULL and blank text."""
    end = _length(payload)
    return F.coalesce(_parsed(payload, StringType(), end, lambda v: (F.size(v) == 2) & (v[1] == end)), F.lit(False))


def value_at(payload: Column, path: list[str], leaf: DataType) -> Column:
    """The value at ``path`` (one key or more, from the root), or NULL when absent, of another type or in invalid JSON."""
    schema = leaf
    for key in reversed(path):
        schema = StructType([StructField(key, schema)])
    end = _length(payload)

    def found(values: Column) -> Column:
        value = values[0]
        for key in path:
            value = value.getField(key)
        return F.when((F.size(values) == 2) & (values[1][END] == end), value)

    root = StructType([*schema.fields, StructField(END, StringType())])
    return _parsed(payload, root, F.concat(F.lit(f'{{"{END}":'), end, F.lit("}")), found)


def record_array(payload: Column, path: list[str], element: StructType) -> Column:
    """The array of records at ``path`` (keys from the root), or NULL when absent, null or not an array.

    Every element gives one record. The typed parse covers the usual payload in one pass; when it fails as
    a whole (an element that is not an object, say), the elements are read as text and parsed one by one,
    so the others keep their values and the odd one gives a record of NULLs.
    """
    typed = value_at(payload, path, array_of(element))
    texts = value_at(payload, path, ArrayType(StringType()))
    return F.coalesce(typed, F.transform(texts, lambda e: F.from_json(e, element)))


def record_array_or_object(payload: Column, key: str, element: StructType) -> Column:
    """Records under ``key`` when it holds either an array of objects or one object.

    The array form is tried first; only payloads where it fails are parsed a second time as an object.
    """
    as_array = record_array(payload, [key], element)
    as_object = value_at(payload, [key], element)
    return F.coalesce(as_array, F.when(as_object.isNotNull(), F.array(as_object)))


def as_int(text: Column) -> Column:
    return text.try_cast("int")


def as_decimal(text: Column) -> Column:
    return text.try_cast(DECIMAL)
