"""JSON codec of chat records.

A record's ``value`` holds UTF-8 text of one JSON object with the keys
``channel``, ``username`` and ``message``.  Decoding stays inside the JVM
(``from_json``): values that are not exactly one JSON object (empty text, a
byte-order mark, arrays, bare scalars, broken JSON) decode to nulls, and a
JSON number in a name becomes its decimal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.sources.schemas import CHAT_PAYLOAD

_CORRUPT = "_corrupt_record"
_DECODE_SCHEMA = T.StructType(CHAT_PAYLOAD.fields + [T.StructField(_CORRUPT, T.StringType())])
# Strict JSON: no single quotes, comments, unquoted names, NaN or infinities.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
}

_JSON_SPACE = " \t\n\r"

# Reasons a chat record cannot become a complete chat fact.
NULL_VALUE = "null_value"
NOT_JSON_OBJECT = "not_json_object"
MISSING_FIELD = "missing_field"


def _text(value) -> Column:
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def parsed_payload(value="value") -> Column:
    """``from_json`` result with a corrupt-record field (null for empty input)."""
    return F.from_json(_text(value), _DECODE_SCHEMA, _JSON_OPTIONS)


def is_json_object(value="value", parsed: Column | None = None) -> Column:
    """True when the text is exactly one JSON object.

    ``from_json`` stops after the first object.  If the text's first brace that
    closes is also its end, nothing follows.  Otherwise the text goes into an
    array before its own checksum, which comes second only if the text is one
    value.
    """
    parsed = parsed if parsed is not None else parsed_payload(value)
    text = _text(value)
    ends_at_first_brace = F.locate("}", text) == F.length(F.rtrim(text, F.lit(_JSON_SPACE)))
    checksum = F.crc32(text.cast("binary")).cast("string")
    one_value = F.get_json_object(F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]")), "$[1]") == checksum
    return (parsed.isNotNull()
            & parsed[_CORRUPT].isNull()
            & F.when(ends_at_first_brace, F.lit(True)).otherwise(F.coalesce(one_value, F.lit(False))))


def decode_payload(value="value", parsed: Column | None = None) -> Column:
    """Struct ``(username, channel, message)``; all null unless one JSON object.

    Pass ``parsed`` (a column already holding ``parsed_payload``) so the JSON
    text is parsed once per row however many fields are read from it.
    """
    parsed = parsed if parsed is not None else parsed_payload(value)
    ok = is_json_object(value, parsed)
    return F.struct(*[F.when(ok, parsed[f.name]).alias(f.name) for f in CHAT_PAYLOAD.fields])


def bad_record_reason(value="value", parsed: Column | None = None) -> Column:
    """Why a record gives no complete chat fact, or null when it does."""
    col = F.col(value) if isinstance(value, str) else value
    parsed = parsed if parsed is not None else parsed_payload(value)
    ok = is_json_object(value, parsed)
    incomplete = (parsed["username"].isNull() | parsed["channel"].isNull()
                  | parsed["message"].isNull())
    return (F.when(col.isNull(), F.lit(NULL_VALUE))
            .when(~ok, F.lit(NOT_JSON_OBJECT))
            .when(incomplete, F.lit(MISSING_FIELD)))


def encode_payload(channel="channel", username="username", message="message") -> Column:
    """UTF-8 JSON bytes of ``{"channel", "username", "message"}``, the publish format."""
    c = [F.col(x) if isinstance(x, str) else x for x in (channel, username, message)]
    return F.to_json(F.struct(c[0].alias("channel"), c[1].alias("username"),
                              c[2].alias("message")),
                     {"ignoreNullFields": "false"}).cast("binary")
