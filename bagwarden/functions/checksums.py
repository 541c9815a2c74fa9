"""Decode the base64 checksums reported by object stores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, octet_length, replace, unbase64, when

from bagwarden.functions.columns import ColumnOrName, as_column

CRC32C_BYTES = 4
MD5_BYTES = 16
EMPTY_FILE_MD5 = "d41d8cd98f00b204e9800998ecf8427e"

# Base64 in the standard or the URL-safe alphabet.
_BASE64_PATTERN = r"\A[A-Za-z0-9+/_-]+={0,2}\z"


def is_decodable(encoded: ColumnOrName) -> Column:
    """Return whether the value is non-empty, padded base64, or null for null input."""
    encoded = as_column(encoded)
    return (octet_length(encoded) % 4 == 0) & encoded.rlike(_BASE64_PATTERN)


def to_hex(encoded: ColumnOrName) -> Column:
    """Convert a base64 checksum to lowercase hex, returning null if it is missing or undecodable."""
    standard_base64 = replace(replace(encoded, lit("-"), lit("+")), lit("_"), lit("/"))
    return when(is_decodable(encoded), lower(F.hex(unbase64(standard_base64))))


def checksum_status(crc32c: ColumnOrName, md5: ColumnOrName) -> Column:
    """Return ``undecodable`` if either checksum is malformed, else ``missing`` if either is null, else ``ok``."""
    both_decodable = is_decodable(crc32c) & is_decodable(md5)
    return (
        when(both_decodable, "ok")
        .when(~both_decodable, "undecodable")
        .otherwise("missing")
    )
