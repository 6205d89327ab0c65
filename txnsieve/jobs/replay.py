"""Repair and replay quarantined messages affected by one of three known producer errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.functions.expressions import with_columns_once
from txnsieve.functions.text import quote_json_numbers
from txnsieve.operators.messages import scorable_records, value_text
from txnsieve.schemas import OFFSET_FIELDS, MEMBER_NAMES, TRANSACTION_FIELDS
from txnsieve.scratch import materialize_to_parquet
from txnsieve.sinks.quarantine import Quarantine
from txnsieve.sinks.tables import Table

JSON_MAP_TYPE = "map<string, string>"


def repair_messages(messages_df: DataFrame) -> DataFrame:
    """Return each message's offset fields and a rewritten ``msg_value`` for the regular parser to validate.

    An array containing a single object is unwrapped. A missing JSON key falls back to its lowercase form.
    One leading dollar sign is stripped from the amount.
    """

    def parse_object(text: Column) -> Column:
        objects = F.from_json(text, f"array<{JSON_MAP_TYPE}>")
        return F.when(F.size(objects) == 1, objects[0]).otherwise(
            F.from_json(text, JSON_MAP_TYPE)
        )

    def get_value(map_col: str, key: str) -> Column:
        return F.col(map_col)[
            F.when(F.map_contains_key(map_col, key), key).otherwise(key.lower())
        ]

    parsed_cols = {
        "plain": parse_object(value_text()),
        "exact": parse_object(quote_json_numbers(value_text())),
    }
    values = {name: get_value("plain", name) for name in MEMBER_NAMES.values()}
    values[MEMBER_NAMES["amount"]] = F.regexp_replace(
        get_value("exact", MEMBER_NAMES["amount"]), r"\A\$", ""
    )
    repaired_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in values.items()))
    )
    parsed_df = with_columns_once(messages_df, parsed_cols).filter(
        F.col("plain").isNotNull()
    )
    return parsed_df.select(
        *OFFSET_FIELDS, repaired_json.cast("binary").alias("msg_value")
    )


def replay_quarantine(
    spark: SparkSession, quarantine: Quarantine, results: Table
) -> None:
    """Move messages that are valid after :func:`repair_messages` to a readable result table, with their offsets.

    Records are written before they are released from quarantine, and offsets already in the table are skipped. This
    makes the job idempotent: a rerun, even after a failure between the two steps, neither loses nor duplicates records.
    """
    records_df = scorable_records(
        repair_messages(quarantine.read(spark).dropDuplicates(list(OFFSET_FIELDS)))
    )
    recovered_df = materialize_to_parquet(
        records_df.select(*OFFSET_FIELDS, *TRANSACTION_FIELDS)
    )
    results.append(
        recovered_df.join(results.read(spark), list(OFFSET_FIELDS), "left_anti")
    )
    quarantine.release(recovered_df)
