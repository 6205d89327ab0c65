"""Reader for JSON Lines files that may contain corrupt records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnsieve.functions.expressions import expand_struct_once
from txnsieve.functions.text import CORRUPT_RECORD_FIELD, parse_json_object
from txnsieve.sources.text_files import read_lines


def infer_json_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema of the JSON Lines files in a directory. Requires a full scan."""
    inferred_schema = spark.read.json(
        path, columnNameOfCorruptRecord=CORRUPT_RECORD_FIELD
    ).schema
    return StructType(
        [field for field in inferred_schema if field.name != CORRUPT_RECORD_FIELD]
    )


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Parse each non-blank line into ``file_name``, the schema's fields and ``corrupt_line``.

    If a line is not a JSON object matching the schema, its fields are null and its text is kept in ``corrupt_line``.
    The schema is inferred if none is given.
    """
    json_schema = (
        StructType.fromDDL(schema) if schema else infer_json_schema(spark, path)
    )
    line = F.col("line_text")
    is_corrupt = F.col(CORRUPT_RECORD_FIELD).isNotNull() | (
        F.btrim(line, F.lit(" \t")) == ""
    )
    parsed_df = (
        read_lines(spark, path, streaming=streaming)
        .filter(F.trim(line) != "")
        .select("*", expand_struct_once(parse_json_object(line, json_schema)))
    )
    return parsed_df.select(
        "file_name",
        *(
            F.when(~is_corrupt, F.col(f"`{name}`")).alias(name)
            for name in json_schema.names
        ),
        F.when(is_corrupt, line).alias("corrupt_line"),
    )
