"""Basic views of a bucket listing."""

from pyspark.sql import Column, DataFrame

from bagwarden.functions.checksums import checksum_status, to_hex
from bagwarden.schemas import OBJECT_KEY


def deduplicate_objects(listing: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per object, with its bucket, its name and the given columns.

    Retried listings produce exact duplicates, so only the required columns have to be shuffled.
    """
    return listing.select(*OBJECT_KEY, *columns).distinct()


def decode_checksums(listing: DataFrame) -> DataFrame:
    """Return each object's checksums in hex, with a status that flags missing or malformed values."""
    return deduplicate_objects(listing, "crc32c", "md5_hash").select(
        *OBJECT_KEY,
        to_hex("crc32c").alias("crc32c_hex"),
        to_hex("md5_hash").alias("md5_hex"),
        checksum_status("crc32c", "md5_hash").alias("status"),
    )
