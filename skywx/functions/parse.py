"""Strict typing of text tokens.

Landed state vectors carry JSON tokens as text.  A token becomes a typed value
only when it is a plain literal of that type: ``abc`` is no number, ``1.5`` is
no integer, and only ``true``/``false`` are booleans.  Anything else gives null
instead of raising, so one bad slot never fails a run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters a plain JSON integer / number literal may hold.
INTEGER_CHARS = "0123456789+-"
NUMBER_CHARS = "0123456789+-.eE"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded(text: Column, chars: str, type_name: str) -> Column:
    """``try_cast`` of text made only of literal characters.

    ``try_cast`` alone rejects words and fractions for integers but accepts
    padding and spellings such as ``NaN`` or ``Infinity``; deleting the allowed
    characters with ``translate`` and requiring nothing to remain rules those
    out.  It is a per-character mapping, far cheaper than a regular expression,
    which matters because Spark may evaluate a projected column once per join
    match rather than once per row.
    """
    return F.when(F.translate(text, chars, "") == "", text.try_cast(type_name))


def strict_bigint(text) -> Column:
    return _guarded(_col(text), INTEGER_CHARS, "bigint")


def strict_int(text) -> Column:
    return _guarded(_col(text), INTEGER_CHARS, "int")


def strict_float(text) -> Column:
    return _guarded(_col(text), NUMBER_CHARS, "float")


def strict_double(text) -> Column:
    return _guarded(_col(text), NUMBER_CHARS, "double")


def strict_boolean(text) -> Column:
    t = _col(text)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def strict_typed(text, type_name: str) -> Column:
    """Type a token by Spark type name (string, bigint, int, float, double, boolean)."""
    if type_name == "string":
        return _col(text)
    return {
        "bigint": strict_bigint,
        "int": strict_int,
        "float": strict_float,
        "double": strict_double,
        "boolean": strict_boolean,
    }[type_name](text)


def strip_unicode_space(text) -> Column:
    """Remove leading and trailing Unicode white space (tabs, CR, no-break space
    included); ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


#: Branches of a choice value, in the order they are tried when unwrapping.
CHOICE_BRANCHES = ("string", "int", "double", "boolean")


def unwrap_choice(choice) -> Column:
    """Text of a choice value (a struct with one field per possible type).

    A null struct gives null; otherwise the first non-null branch in the order
    string, int, double, boolean, cast to text.
    """
    c = _col(choice)
    return F.coalesce(*[c[b].cast("string") for b in CHOICE_BRANCHES])


def _by_first_part(fields: Mapping[str, str]) -> dict[str, dict[str, str]]:
    """Groups ``a.b`` and ``a.c`` under ``a``, with what is left of their paths."""
    groups: dict[str, dict[str, str]] = {}
    for path, kind in fields.items():
        first, _, rest = path.partition(".")
        groups.setdefault(first, {})[rest] = kind
    return groups


def _retyped(value: Column, data_type: T.DataType, fields: Mapping[str, str], path: str) -> Column:
    """``value`` with the listed fields in their new types; the empty path stands for the value itself."""
    if isinstance(data_type, T.ArrayType):
        return F.transform(value, lambda item: _retyped(item, data_type.elementType, fields, path))
    if "" in fields:
        kind = fields[""]
        return strict_typed(value, kind) if isinstance(data_type, T.StringType) else value.try_cast(kind)
    if not isinstance(data_type, T.StructType):
        raise ValueError(f"{path} has no fields")
    changed = value
    for name, inner in _by_first_part(fields).items():
        if name not in data_type.names:
            raise ValueError(f"no field {name} in {path}")
        changed = changed.withField(f"`{name}`", _retyped(value.getField(name), data_type[name].dataType, inner, f"{path}.{name}"))
    return changed


def resolve_types(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Rows with the fields at the given paths, such as ``wind.speed``, in the given types.

    Paths lead into structs and through arrays of them.  Text becomes a value only
    if it is a plain literal of the type (see :func:`strict_typed`), anything else
    gives null.  All other fields, null structs and the order of columns stay as they are.
    """
    columns = {}
    for name, inner in _by_first_part(fields).items():
        if name not in df.columns:
            raise ValueError(f"no column {name}")
        columns[name] = _retyped(F.col(f"`{name}`"), df.schema[name].dataType, inner, name)
    return df.withColumns(columns)
