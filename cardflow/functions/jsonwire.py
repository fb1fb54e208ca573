"""The JSON wire format of a transaction message: decoding, parsing and encoding.

Parsing is one ``from_json`` with the fixed 15-field schema. Two quirks of the wire format
need care:

* The old producer wrote a missing text value as a bare ``NaN`` token. A typed parse turns
  that token into the text ``"NaN"``, indistinguishable from a real string. The token is
  therefore rewritten to ``null`` for the text fields before parsing; in the numeric zip
  field it stays NaN.
* A message is malformed for one of three reasons: ``encoding`` (null or not UTF-8),
  ``syntax`` (not one JSON object) or ``type`` (a field of the wrong JSON type). The typed
  parse flags both of the last two in its corrupt-record field; a second, all-text parse,
  evaluated only for flagged rows, separates them, because every JSON value fits a text field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.text import whole_number
from cardflow.schemas import WIRE_FIELDS

CORRUPT_FIELD = "_corrupt_record"

_TYPED_SCHEMA = T.StructType(
    [T.StructField(w, t) for w, _, t in WIRE_FIELDS] + [T.StructField(CORRUPT_FIELD, T.StringType())])
_TEXT_SCHEMA = T.StructType(
    [T.StructField(w, T.StringType()) for w, _, _ in WIRE_FIELDS]
    + [T.StructField(CORRUPT_FIELD, T.StringType())])
# Integer fields as text, for whole numbers that are written in another way.
_LOOSE_SCHEMA = T.StructType(
    [T.StructField(w, T.StringType() if isinstance(t, T.IntegerType) else t) for w, _, t in WIRE_FIELDS]
    + [T.StructField(CORRUPT_FIELD, T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}

_TEXT_KEYS = "|".join(re.escape(w) for w, _, t in WIRE_FIELDS if isinstance(t, T.StringType))
# A bare NaN token as the value of one of the text keys. The search starts from the rare token and looks back for
# the key, since every quote could start a key. Looking back needs a bound, and this one is beyond any text.
_SPACE = r"\s{0,500000000}"
_BARE_NAN_IN_TEXT_FIELD = rf'NaN(?<="(?:{_TEXT_KEYS})"{_SPACE}:{_SPACE}NaN)(?=\s*[,}}])'
# A boolean, object or array as the value of one of the text keys, at any depth.
_NON_TEXT_IN_TEXT_FIELD = r'"(?:' + _TEXT_KEYS + r')"\s*:\s*(?:true|false|\{|\[)'
# A JSON string as the value of the zip key.
_STRING_IN_ZIP = r'"Zip"\s*:\s*"'

# A fraction as the parser writes it into a text field.
_REWRITTEN_NUMBER = r"^-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?\z"

REASON_ENCODING = "encoding"
REASON_SYNTAX = "syntax"
REASON_TYPE = "type"


def valid_utf8(value: Column) -> Column:
    """True when the payload is present and is valid UTF-8."""
    return F.coalesce(F.is_valid_utf8(value), F.lit(False))


def decode_payload(value: Column) -> Column:
    """The payload as text when it is valid UTF-8, else null. Nothing is trimmed or unescaped."""
    return F.when(valid_utf8(value), value.cast("string"))


def is_one_document(text: Column) -> Column:
    """False when more text follows the first JSON value; Spark's parser ignores what follows it."""
    # As a list of the text and a zero, only a single value gives two elements.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(listed) == 2, F.lit(False))


def has_trailing_text(text: Column) -> Column:
    """True when more text follows the message's first JSON value."""
    # Almost every payload has one closing brace, at its end; only the others are read again.
    one_brace = text.endswith("}") & (F.octet_length(F.substring_index(text, "}", 1)) == F.octet_length(text) - 1)
    return F.when(one_brace, F.lit(False)).otherwise(~is_one_document(text))


def _non_text_field(text: Column) -> Column:
    """True when one of the document's own text fields, not a nested one, holds a boolean, object or array."""
    document = F.try_parse_json(F.regexp_replace(text, r":\s*NaN(?=\s*[,}])", ":null"))
    found = F.lit(False)
    for wire, _, kind in WIRE_FIELDS:
        if isinstance(kind, T.StringType):
            held = F.schema_of_variant(F.try_variant_get(document, f'$["{wire}"]', "variant"))
            found = found | F.coalesce(held.rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.lit(False))
    return found


def prepare_text(text: Column) -> Column:
    """Message text with bare NaN tokens of the text fields rewritten to null."""
    return F.when(text.contains("NaN"), F.regexp_replace(text, _BARE_NAN_IN_TEXT_FIELD, "null")).otherwise(text)


def typed_parse(prepared: Column) -> Column:
    """The 15 wire fields under their wire keys, plus the corrupt-record field."""
    return F.from_json(prepared, _TYPED_SCHEMA, _PARSE_OPTIONS)


def _lenient_type(text: Column, typed: Column) -> Column:
    """True when Spark's parser accepted a value the wire format does not allow: a boolean,
    object or array in a text field, or a JSON string in the zip field.

    The parser writes such a value into the text field as 'true', 'false', '{...' or '[...'. These and
    a non-finite zip pick the few rows that could hold one; only those are matched against the
    exact pattern.
    """
    maybe_text = F.lit(False)
    for wire, _, kind in WIRE_FIELDS:
        if isinstance(kind, T.StringType):
            value = typed.getField(wire)
            maybe_text = maybe_text | value.isin("true", "false") | value.startswith("{") | value.startswith("[")
    zip_value = typed.getField("Zip")
    odd_zip = F.coalesce(F.isnan(zip_value) | (F.abs(zip_value) == F.lit(float("inf"))), F.lit(False))
    return (F.when(maybe_text, F.when(text.rlike(_NON_TEXT_IN_TEXT_FIELD), _non_text_field(text))
                   .otherwise(F.lit(False))).otherwise(F.lit(False))
            | F.when(odd_zip, text.rlike(_STRING_IN_ZIP)).otherwise(F.lit(False)))


def malformed_reason(text: Column, prepared: Column, typed: Column) -> Column:
    """Null for a well-formed message, else 'encoding', 'syntax' or 'type'.

    '{}' and the literal 'null' are well formed; text after the closing brace is a syntax
    error. The all-text parse that tells syntax from type errors sits inside the CASE
    branch, so it runs only for flagged rows.
    """
    as_text = F.from_json(prepared, _TEXT_SCHEMA, _PARSE_OPTIONS)
    null_document = F.trim(text) == F.lit("null")
    corrupt = typed.isNull() | typed.getField(CORRUPT_FIELD).isNotNull()
    return (
        F.when(text.isNull(), F.lit(REASON_ENCODING))
        .when(null_document, F.lit(None).cast("string"))
        .when(~corrupt & has_trailing_text(text), F.lit(REASON_SYNTAX))
        .when(~corrupt & _lenient_type(text, typed), F.lit(REASON_TYPE))
        .when(~corrupt, F.lit(None).cast("string"))
        .when(as_text.isNull() | as_text.getField(CORRUPT_FIELD).isNotNull() | has_trailing_text(text), F.lit(REASON_SYNTAX))
        .otherwise(F.lit(REASON_TYPE)))


def _literal(text: Column, wire: str, parsed: Column) -> Column:
    """A text field's value; a number keeps the digits it was written with.

    The parser writes fractions anew (1.50 as 1.5, 1E2 as 100.0), so what looks like one is taken from the
    message, unless it was in quotes there.
    """
    written = F.regexp_extract(text, rf'"{re.escape(wire)}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    # Few texts hold a point; only they are matched against the pattern.
    return F.when(parsed.contains(".") & parsed.rlike(_REWRITTEN_NUMBER), F.coalesce(F.nullif(written, F.lit("")), parsed)).otherwise(parsed)


def wire_fields(typed: Column, text: Column) -> list[Column]:
    """The 15 typed fields of the parsed message ``text`` under their column names."""
    return [(_literal(text, w, typed.getField(w)) if isinstance(t, T.StringType) else typed.getField(w)).alias(n)
            for w, n, t in WIRE_FIELDS]


def wire_columns(reason: Column, typed: Column, text: Column) -> list[Column]:
    """``wire_fields``, all null when ``reason`` is set."""
    return [F.when(reason.isNull(), field).alias(n) for field, (_, n, _) in zip(wire_fields(typed, text), WIRE_FIELDS, strict=True)]


def loose_parse(text: Column) -> Column:
    """The wire fields of a message, with its integer fields as text."""
    return F.from_json(prepare_text(text), _LOOSE_SCHEMA, _PARSE_OPTIONS)


def with_whole_numbers(text: Column, loose: Column) -> Column:
    """The typed fields of message ``text`` from its ``loose_parse``; null if a value fits its field in no way.

    Integer fields may hold a whole number as a string ("7") or with zeros behind a point (1.0).
    """
    fits = loose.isNotNull() & loose.getField(CORRUPT_FIELD).isNull() & ~_lenient_type(text, loose)
    fields = []
    for wire, _, kind in WIRE_FIELDS:
        value = loose.getField(wire)
        if isinstance(kind, T.IntegerType):
            number = whole_number(_literal(text, wire, value))
            fits = fits & (value.isNull() | number.isNotNull())
            value = number
        fields.append(value.alias(wire))
    return F.when(fits, F.struct(*fields))


def encode_wire(fields: dict[str, Column]) -> Column:
    """One JSON object with the 15 wire keys in source order, nulls written as null.

    ``fields`` maps column names to typed values. Non-ASCII text is written as itself.
    """
    s = F.struct(*[fields[n].alias(w) for w, n, _ in WIRE_FIELDS])
    return F.to_json(s, {"ignoreNullFields": "false"})
