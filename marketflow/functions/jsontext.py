"""Strict reading of JSON page payloads and API error bodies.

A payload is parsed as ``array<map<string,string>>``.  Unlike a struct
schema, a map keeps the difference between an absent key and an explicit
null, and every value arrives as text: strings unescaped, numbers as their
decimal text, nested values as JSON text.  A body that is not an array (an
error object, truncated text, HTML) parses to null, so callers can reject it
instead of losing it in ``explode``.  An element that is not an object is a
null map, which lacks every key.

The reader stops after the first JSON value of a text.  To notice what
follows it, the text is read as a member of an object with one more member
behind it, which is only found if no bracket in the text ends the object
early.  The text is also read inside an array, which must then hold exactly
one element: a comma in the text would add members to the object unnoticed.

Spark's JSON reader accepts the bare ``NaN`` token the feed sometimes sends
and hands it over as the text ``"NaN"`` with its quotes; a quoted ``"NaN"``
string arrives as ``NaN``.  Both mean "no value".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSET_ARRAY_TYPE = "array<map<string,string>>"
DEFAULT_ERROR_MESSAGE = "Unknown API error"

# A signed decimal or scientific-notation number, the only text a measure may hold.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The bare NaN token as the JSON reader renders it.
BARE_NAN_TEXT = '"NaN"'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(text, kind: str) -> Column:
    """The text read as ``value`` of a type; ``end`` is null when the text has unpaired brackets or is no JSON."""
    wrapped = F.concat(F.lit('{"value":'), _col(text), F.lit(',"end":1}'))
    return F.from_json(wrapped, f"value {kind}, end int", {"allowSingleQuotes": "false"})


def _single(text) -> Column:
    """Whether the text is a single element when read inside an array."""
    return F.size(F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})) == 1


def _once(value: Column, result) -> Column:
    """``result`` of a value that is computed once however often it is used."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def parse_assets(text) -> Column:
    """The elements of a JSON array as ``array<map<string,string>>``, or null when the text is none."""
    # One element that is not an object fails the typed reading; only such pages are read again.
    element = lambda x: F.when(x.startswith("{"), F.from_json(x, "map<string,string>", {"allowSingleQuotes": "false"}))
    mixed = F.transform(_whole(text, "array<string>")["value"], element)
    return _once(_whole(text, ASSET_ARRAY_TYPE), lambda x: F.when(x["end"].isNotNull() & _single(text), F.coalesce(x["value"], mixed)))


def array_length(text) -> Column:
    """Element count when the text is a JSON array (blanks ignored), else null."""
    return _once(_whole(text, "array<string>"), lambda x: F.when(x["end"].isNotNull() & x["value"].isNotNull() & _single(text), F.size(x["value"])))


def is_json(text) -> Column:
    """Whether the text is one whole JSON value; false for null.  Tolerates bare NaN."""
    return F.coalesce(_whole(text, "string")["end"].isNotNull() & _single(text), F.lit(False))


def page_shape(text) -> Column:
    """'accepted' for a non-empty JSON array, 'empty' for ``[]``, else 'not_array'."""
    n = array_length(text)
    return F.when(n > 0, F.lit("accepted")).when(n == 0, F.lit("empty")).otherwise(F.lit("not_array"))


def error_message(body, default: str = DEFAULT_ERROR_MESSAGE) -> Column:
    """The API's ``status.error_message``; the default for JSON without it; null for non-JSON."""
    b = _col(body)
    msg = F.get_json_object(b, "$.status.error_message")
    status_is_object = F.get_json_object(b, "$.status").startswith("{")
    found = F.when(status_is_object, msg)
    return F.when(is_json(b), F.coalesce(found, F.lit(default)))


def is_nan_text(raw) -> Column:
    r = _col(raw)
    return (r == F.lit(BARE_NAN_TEXT)) | (F.lower(F.trim(r)) == F.lit("nan"))


def measure_converts(raw) -> Column:
    """True when a measure's text is absent, null, NaN or a number."""
    r = _col(raw)
    return r.isNull() | is_nan_text(r) | F.trim(r).rlike(NUMBER_PATTERN)


def measure_value(raw) -> Column:
    """The measure as a double; NaN and null give null.  Only call on convertible text."""
    r = _col(raw)
    return F.when(r.isNull() | is_nan_text(r), F.lit(None).cast("double")).otherwise(F.trim(r).cast("double"))


def missing_keys(obj, required) -> Column:
    """Required keys absent from a map, in the order given; an explicit null is present, a null map lacks all."""
    m = _col(obj)
    return F.filter(F.array(*[F.lit(k) for k in required]), lambda k: ~F.coalesce(F.map_contains_key(m, k), F.lit(False)))


def payload_text(assets) -> Column:
    """Encode structured asset objects as a JSON payload, keeping null fields.

    ``to_json`` drops null fields by default, which would turn an explicit
    null into a missing key and fail the batch later.
    """
    return F.to_json(_col(assets), {"ignoreNullFields": "false"})
