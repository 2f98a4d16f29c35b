"""Lookups in small sorted arrays, without a join."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, explode, from_json, get, lit, when
from pyspark.sql.types import ArrayType, StructType


def struct_array_literal(rows: Sequence[Row], schema: StructType) -> Column:
    """Build a constant array of structs from rows of numbers, strings and timestamps."""
    return from_json(
        lit(json.dumps([row.asDict() for row in rows], default=str)), ArrayType(schema)
    )


def with_lower_bound_index(
    df: DataFrame, output_col: str, sorted_values: Sequence[int], value: Column
) -> DataFrame:
    """Add `output_col` with the number of `sorted_values` less than `value`, using binary search.

    Each search step is a separate projection, which Spark compiles. A fold would be interpreted row by row.
    """
    lookup = from_json(lit(json.dumps(list(sorted_values))), "array<long>")
    index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for step in (
        2**power for power in reversed(range(len(sorted_values).bit_length()))
    ):
        df = df.withColumn(
            output_col,
            index + when(get(lookup, index + (step - 1)) < value, step).otherwise(0),
        )
    # The explode blocks predicate pushdown on the index. A pushed-down filter would double in size at every step.
    return df.withColumn(output_col, explode(array(index)))
