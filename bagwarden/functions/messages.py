"""Parse the resource names, messages and attributes of storage events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    from_json,
    length,
    lit,
    octet_length,
    position,
    regexp_replace,
    startswith,
    substr,
    try_validate_utf8,
    unbase64,
    when,
)

from bagwarden.functions.columns import ColumnOrName, as_column

# Event types and resource name components, as sent by the object store.
UPLOAD_EVENT_TYPE = "object.finalize"
REMOVAL_EVENT_TYPE = "object.archive"
PING_EVENT_TYPE = "topic.publish"
_BUCKET_PREFIX = "projects/_/buckets/"
_OBJECT_NAME_PREFIX = "/objects/"

_STANDARD_BASE64_PATTERN = r"\A(?:[A-Za-z0-9+/]+={0,2})?\z"
_EMPTY_OBJECT_PATTERN = r"\A[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z"
_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'

# Enforce the RFC 8259 grammar and lift the parser's size limits.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}


def _object_path_prefix(bucket: ColumnOrName) -> Column:
    return concat(lit(_BUCKET_PREFIX), bucket, lit(_OBJECT_NAME_PREFIX))


def extract_object_name(resource: ColumnOrName, bucket: ColumnOrName) -> Column:
    """Extract the object name, or null if the resource name does not start with the bucket's object path prefix."""
    prefix = _object_path_prefix(bucket)
    return when(startswith(resource, prefix), substr(resource, length(prefix) + 1))


def extract_embedded_object_name(
    resource: ColumnOrName, bucket: ColumnOrName
) -> Column:
    """Like :func:`extract_object_name`, but match the prefix at any position, such as after a hostname."""
    prefix = _object_path_prefix(bucket)
    start = position(prefix, resource)
    return when(contains(resource, prefix), substr(resource, start + length(prefix)))


def decode_message_text(data: ColumnOrName) -> Column:
    """Decode padded standard base64 to UTF-8 text, returning null for invalid base64 or UTF-8."""
    data = as_column(data)
    is_base64 = (octet_length(data) % 4 == 0) & data.rlike(_STANDARD_BASE64_PATTERN)
    return when(is_base64, try_validate_utf8(unbase64(data).cast("string")))


def is_empty_object(text: ColumnOrName) -> Column:
    """Return whether the text is an empty JSON object."""
    return as_column(text).rlike(_EMPTY_OBJECT_PATTERN)


def is_json(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one strict JSON value.

    Spark's parser ignores trailing content after the first value. Only a single value parses as both an
    object member's value and an array element, so the text is tested in both positions. Valid string literals
    are first replaced with empty ones, because the parser has a fixed limit on key length.
    """
    text = regexp_replace(text, _JSON_STRING_PATTERN, '""')

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit('{"value":' + prefix), text, lit(suffix + ',"end":true}'))
        return from_json(wrapped, "end boolean", STRICT_JSON_OPTIONS)["end"].isNotNull()

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def parse_unsigned_int(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits as a long, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(_UNSIGNED_INT_PATTERN), text.cast("long"))
