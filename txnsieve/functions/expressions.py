"""Helpers for embedding fitted parameters and expensive expressions in a query plan."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(value)!r}')"


def doubles_sql(values: Sequence[float]) -> str:
    """Format doubles losslessly as a SQL array, using one JSON literal that the optimiser constant-folds."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def text_sql(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier_sql(name: str) -> str:
    """Quote and escape a column, table or database name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct once per row.

    Catalyst inlines a projected expression into every downstream filter that uses it. A generator acts
    as an optimisation barrier, so each message is parsed, or each row scored, only once.
    """
    return F.inline(F.array(struct))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns without downstream filters re-evaluating them; see :func:`expand_struct_once`."""
    temp_columns = {f"_{name}": column for name, column in columns.items()}
    projected_df = df.withColumns(temp_columns).drop(*columns)
    return projected_df.select(
        "*", expand_struct_once(F.struct(*temp_columns)).alias(*columns)
    ).drop(*temp_columns)


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across retries and reruns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
