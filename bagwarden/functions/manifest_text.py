"""Path escaping and line parsing for standard manifests (RFC 8493, section 2.1.3)."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace

from bagwarden.functions.columns import ColumnOrName, as_column

# Characters that are percent-encoded in paths. Order matters: "%" is encoded first and decoded last.
_ESCAPES = {"%": "%25", "\r": "%0D", "\n": "%0A"}

_LINE_PATTERN = r"(?s)\A[0-9A-Fa-f]{32}[ \t]++(.+)\z"


def escape_path(path: ColumnOrName) -> Column:
    """Percent-encode a path for use in a manifest."""
    for char, escaped in _ESCAPES.items():
        path = replace(path, lit(char), lit(escaped))
    return as_column(path)


def unescape_path(path: ColumnOrName) -> Column:
    """Decode a percent-encoded manifest path. Each escape sequence is decoded only once."""
    for char, escaped in reversed(_ESCAPES.items()):
        path = replace(path, lit(escaped), lit(char))
    return as_column(path)


def extract_path(line: ColumnOrName) -> Column:
    """Extract the escaped path after a line's MD5 and whitespace, or an empty string if the line is malformed."""
    return regexp_extract(line, _LINE_PATTERN, 1)
