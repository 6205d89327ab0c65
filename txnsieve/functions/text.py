"""Column expressions for decoding bytes and parsing JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_FIELD = "_unparsed"
JSON_STRING = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
# Group 1 captures everything before the next number outside a string literal; group 2 captures that number.
NEXT_NUMBER = rf"""\G((?:{JSON_STRING}|[^"'\d-]++|-(?!\d))*+)(-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)"""


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def quote_json_numbers(json_text: Column) -> Column:
    """Quote each number in well-formed JSON so that parsers do not round it to a double."""
    return F.regexp_replace(json_text, NEXT_NUMBER, '$1"$2"')


def string_schema(*field_names: str) -> StructType:
    """Build a schema that reads each named field as a string, regardless of its JSON type."""
    return StructType([StructField(name, StringType()) for name in field_names])


def parse_json_object(json_text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct, capturing malformed or mismatched input in ``CORRUPT_RECORD_FIELD``."""
    extended_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_FIELD, StringType())]
    )
    return F.from_json(
        json_text, extended_schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    )
