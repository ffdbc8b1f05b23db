"""Column expressions for object keys in the landing buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key prefix and suffix of raw event files, and key prefix of their processed output.
RAW_PREFIX = "raw/"
EVENT_FILE_SUFFIX = ".json"
PROCESSED_PREFIX = "processed/"


def decode_key(encoded_key: Column) -> Column:
    """URL-decode a key once, preserving any ``%`` outside a valid escape, which would otherwise make Spark raise.

    Invalid UTF-8 is replaced with U+FFFD. An encoded surrogate yields one U+FFFD per byte, as Unicode recommends.
    """
    escaped_key = F.regexp_replace(encoded_key, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(F.regexp_replace(escaped_key, "(?i)%ED(?=%[AB])", "%FF"))


def is_event_file(key: Column) -> Column:
    return key.startswith(RAW_PREFIX) & key.endswith(EVENT_FILE_SUFFIX)


def object_url(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)
