"""Strict JSON decoding with explicit typing rules.

Spark's ``from_json`` is lenient in ways that matter here: it reads truncated
text up to the cut, turns numbers and booleans into strings for string fields,
and accepts the string ``"NaN"`` for a double.  These helpers parse once into a
VARIANT with ``try_parse_json`` (strict: truncated text gives NULL) and then
read each field by its JSON type:

* strings only from JSON strings,
* BIGINT and INT only from JSON integers in range,
* DOUBLE from any JSON number, and from the bare tokens ``NaN``,
  ``Infinity`` and ``-Infinity`` when the text is read leniently.

A missing field and a field of another type both give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bare non-finite number tokens in value position (after a key's colon).
_NONFINITE_TOKEN = r'("\s*:\s*)(NaN|Infinity|-Infinity)(\s*[,}])'
# Marker strings that stand for those tokens inside the variant.
_END = "end of text"
_MARK = "\u0000"
_MARKED = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}


def parse_strict(text: Column) -> Column:
    """VARIANT of a JSON text; NULL unless the whole text is one valid JSON value.

    The parser stops behind the first value and ignores what follows.  The text
    is therefore read as the first of two elements: unless the second is the
    mark put there, something else follows the value."""
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    alone = lambda v: ((F.try_variant_get(v, "$[1]", "string") == _END)
                       & F.variant_get(v, "$[2]", "variant").isNull())
    return F.transform(F.array(parsed), lambda v: F.when(
        alone(v), F.variant_get(v, "$[0]", "variant")))[0]


def parse_lenient(text: Column) -> Column:
    """VARIANT of a JSON text that may hold bare NaN or Infinity numbers.

    Such tokens become marker strings, which ``get_double`` turns back into
    the non-finite double.  Everything else must be valid JSON."""
    marked = F.when(
        F.instr(text, "NaN") + F.instr(text, "Infinity") > 0,
        F.regexp_replace(text, _NONFINITE_TOKEN, '$1"\\\\u0000$2"$3'),
    ).otherwise(text)
    return parse_strict(marked)


def parse_once(parsed: Column) -> Column:
    """Wrap a parse so a query evaluates it once per row.

    The optimiser pushes filters below projections by copying their
    expressions, which would parse the text again for every field a filter
    reads.  A one-element ``explode`` is a barrier it does not push through;
    field reads above it stay cheap variant lookups."""
    return F.explode(F.array(parsed))


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed and its top level is a JSON object."""
    starts_object = F.when(text.startswith("{"), F.lit(True)).otherwise(text.rlike(r"^\s*\{"))
    return parsed.isNotNull() & starts_object


def _field(v: Column, path: str) -> Column:
    return F.variant_get(v, f"$.{path}", "variant")


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT; NULL when the key is missing.

    Reading a field once and typing it with the ``as_*`` helpers is cheaper
    than looking the path up for every check."""
    return _field(v, path)


def json_type(v: Column, path: str) -> Column:
    """Spark's name for the JSON type at ``path``: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, VOID (null), OBJECT<...>, ARRAY<...>; NULL when missing."""
    return F.schema_of_variant(_field(v, path))


def has_field(v: Column, path: str) -> Column:
    """True when the key exists, whatever its value (JSON null included)."""
    return _field(v, path).isNotNull()


def as_string(f: Column) -> Column:
    """A field VARIANT as a string, only if it holds a JSON string."""
    s = F.variant_get(f, "$", "string")
    markers = [F.lit(_MARK + token) for token in _MARKED]
    return F.when((F.schema_of_variant(f) == "STRING") & ~s.isin(*markers), s)


def as_long(f: Column) -> Column:
    return F.when(F.schema_of_variant(f) == "BIGINT", F.try_variant_get(f, "$", "bigint"))


def as_int(f: Column) -> Column:
    return F.when(F.schema_of_variant(f) == "BIGINT", F.try_variant_get(f, "$", "int"))


def as_double(f: Column) -> Column:
    t = F.schema_of_variant(f)
    expr = F.when((t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL"),
                  F.variant_get(f, "$", "double"))
    s = F.variant_get(f, "$", "string")
    for token, number in _MARKED.items():
        expr = expr.when((t == "STRING") & (s == _MARK + token), F.lit(number))
    return expr


def get_string(v: Column, path: str) -> Column:
    return as_string(_field(v, path))


def get_long(v: Column, path: str) -> Column:
    return as_long(_field(v, path))


def get_int(v: Column, path: str) -> Column:
    return as_int(_field(v, path))


def get_double(v: Column, path: str) -> Column:
    return as_double(_field(v, path))


def is_json_object_value(v: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object."""
    return json_type(v, path).startswith("OBJECT")


def as_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text, the way a program would print it:
    string characters, integer digits, ``None`` for null or missing, and the
    JSON text for anything else."""
    t = json_type(v, path)
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit("None"))
        .when(t == "STRING", F.try_variant_get(v, f"$.{path}", "string"))
        .when(t == "BOOLEAN",
              F.when(F.try_variant_get(v, f"$.{path}", "boolean"), "True").otherwise("False"))
        .otherwise(F.to_json(_field(v, path)))
    )
