"""Expressions over API response bodies.

A response is one of three kinds:

* ``data``  - 2xx status and a body that parses as a non-empty JSON array;
* ``end``   - 2xx status and a body that is JSON ``[]``, ``{}`` or ``null``
              (white space around it ignored): the listing is over;
* ``error`` - anything else: no status (timeout), another status, a body
              that is not JSON, or any other JSON value.

``json_array_length`` settles the common cases in one streaming parse; only
bodies that are not arrays are parsed again as VARIANT to tell an end marker
from an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pagelake.spec import RECORD_SCHEMA

DATA, END, ERROR = "data", "end", "error"

# JSON read options for records: keep what parses, and read a quoted "NaN" or
# "Infinity" in a numeric field as NULL like any other quoted value.
READ_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}

# Reasons a failed response failed.
TIMEOUT, HTTP, UNPARSABLE, NOT_ARRAY = "timeout", "http", "unparsable", "not_array"


def _c(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_success(status: Column | str) -> Column:
    s = _c(status)
    return s.isNotNull() & s.between(200, 299)


# A JSON string, and everything between its quotes.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def is_one_value(body: Column | str) -> Column:
    """Whether the body is a single JSON value: nothing after it, and no single-quoted strings, which Spark's reader lets pass."""
    b = _c(body)
    single_quoted = F.when(b.contains("'"), F.regexp_replace(b, _STRING, "").contains("'")).otherwise(F.lit(False))
    return F.coalesce((F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1) & ~single_quoted, F.lit(False))


def array_length(body: Column | str) -> Column:
    """Elements of a JSON array body; NULL when the body is not a valid array."""
    return F.when(is_one_value(body), F.json_array_length(_c(body)))


def _is_end_value(body: Column) -> Column:
    """Body is JSON ``{}`` or ``null`` (``[]`` is caught by ``array_length``)."""
    parsed = F.try_parse_json(body)
    return is_one_value(body) & (F.is_variant_null(parsed) | (F.schema_of_variant(parsed) == F.lit("OBJECT<>")))


def page_kind(status: Column | str, body: Column | str, length: Column | None = None) -> Column:
    """``data``, ``end`` or ``error`` for one response; ``length`` is the body's ``array_length`` if a column holds it."""
    b = _c(body)
    n = array_length(b) if length is None else length
    return (
        F.when(~is_success(status), F.lit(ERROR))
        .when(n > 0, F.lit(DATA))
        .when(n == 0, F.lit(END))
        .when(b.isNotNull() & _is_end_value(b), F.lit(END))
        .otherwise(F.lit(ERROR))
    )


def error_kind(status: Column | str, body: Column | str) -> Column:
    """Why a response is an error; NULL for data and end responses."""
    s, b = _c(status), _c(body)
    n = array_length(b)
    parses = F.try_parse_json(b).isNotNull()
    return (
        F.when(s.isNull(), F.lit(TIMEOUT))
        .when(~is_success(s), F.lit(HTTP))
        .when(n.isNotNull(), F.lit(None))
        .when(b.isNull() | ~parses, F.lit(UNPARSABLE))
        .when(_is_end_value(b), F.lit(None))
        .otherwise(F.lit(NOT_ARRAY))
    ).cast("string")


def record_array_type(schema: StructType = RECORD_SCHEMA) -> ArrayType:
    return ArrayType(schema, containsNull=True)


def parse_records(body: Column | str, schema: StructType = RECORD_SCHEMA, mode: str = "PERMISSIVE") -> Column:
    """The body typed as an array of records.

    Each element is read on its own, so one that is no object becomes a NULL record and costs no other.

    Missing keys give NULL, unknown keys are dropped, a JSON number in a text
    field becomes its JSON text, and a value that does not fit a numeric field
    (a quoted coordinate, say) becomes NULL while the rest of the record stays.
    NULL when the body is not a JSON array.
    """
    options = {**READ_OPTIONS, "mode": mode}
    elements = F.from_json(_c(body), ArrayType(StringType()), options)
    return F.transform(elements, lambda element: F.from_json(element, schema, options))


# A number as text: optional sign, digits with an optional fraction, an
# optional exponent, white space around it allowed. NaN and Infinity are not numbers here.
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_from_text(text: Column | str) -> Column:
    """The double a text holds, or NULL when it is not a plain number."""
    t = _c(text)
    return F.when(t.rlike(_NUMBER_TEXT), F.trim(t).cast("double"))


def text_schema(schema: StructType = RECORD_SCHEMA) -> StructType:
    """``schema`` with every numeric field read as text (for opt-in coercion)."""
    return StructType(
        [StructField(f.name, StringType(), True) if f.dataType.typeName() == "double" else f for f in schema.fields]
    )
