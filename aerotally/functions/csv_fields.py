"""Column expressions that split one CSV record and check its fields.

A record is comma-separated; a field wrapped in double quotes may hold
commas, line feeds and doubled quotes (read as one quote).  An empty field,
quoted or not, is null.  Text keeps its exact content.  Numeric fields must
be bare: integers an optional minus and digits within the type's range,
floats a decimal number with an optional exponent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# one field after a separator: quoted with doubled inner quotes, or bare; the
# possessive repeats keep the matcher from recursing over long fields
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# bare integer: optional minus, then digits
INT_PATTERN = r"^-?[0-9]+\z"
# bare decimal number: optional minus, digits with an optional fraction, optional exponent
FLOAT_PATTERN = r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][-+]?[0-9]+)?\z"

_SPARK_TYPES = {"bigint": "bigint", "int": "int", "float": "float", "string": "string"}


def split_fields(text: Column) -> Column:
    """The raw fields of a record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def well_formed(text: Column, fields: Column) -> Column:
    """True when the fields rebuild the record exactly (no stray quote or text
    after a closing quote)."""
    return F.array_join(fields, ",") == text


def unquote(raw: Column) -> Column:
    """Field text: outer quotes removed, doubled quotes read as one, empty as null."""
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    return F.nullif(F.when(quoted, inner).otherwise(raw), F.lit(""))


def _is_empty(raw: Column) -> Column:
    return (raw == "") | (raw == '""')


def valid_number(raw: Column, kind: str) -> Column:
    """True when a numeric field is empty or a bare number of its type."""
    if kind in ("int", "bigint"):
        fits = raw.rlike(INT_PATTERN) & raw.try_cast(_SPARK_TYPES[kind]).isNotNull()
    elif kind == "float":
        value = raw.try_cast("float")
        fits = raw.rlike(FLOAT_PATTERN) & value.isNotNull() & (F.abs(value) < F.lit(float("inf")))
    else:
        return F.lit(True)
    return _is_empty(raw) | fits


def typed_value(raw: Column, kind: str) -> Column:
    if kind == "string":
        return unquote(raw)
    return F.when(_is_empty(raw), F.lit(None)).otherwise(raw.try_cast(_SPARK_TYPES[kind])) \
        .cast(_SPARK_TYPES[kind])


def record_fits(text: Column, fields: Column, columns: list[tuple[str, str]]) -> Column:
    """True when a record has the declared field count and every number is valid."""
    checks = [well_formed(text, fields), F.size(fields) == len(columns)]
    checks += [valid_number(F.get(fields, i), kind)
               for i, (_, kind) in enumerate(columns) if kind != "string"]
    return reduce(lambda a, b: a & b, checks)


def header_matches(text: Column, fields: Column, names: list[str]) -> Column:
    """True when a header lists ``names`` in order, each bare or double-quoted."""
    plain = F.transform(fields, lambda f: F.coalesce(unquote(f), F.lit("")))
    expected = F.array(*[F.lit(n) for n in names])
    return well_formed(text, fields) & (F.size(fields) == len(names)) & (plain == expected)


def typed_columns(fields: Column, columns: list[tuple[str, str]]) -> list[Column]:
    return [typed_value(F.get(fields, i), kind).alias(name)
            for i, (name, kind) in enumerate(columns)]
