"""Carries a table's own columns past an operator, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(table: DataFrame, **inputs: str) -> DataFrame:
    """All columns as one struct, row, beside the named inputs of an operator; row.* gives them back."""
    own = F.struct(*(table[f"`{c}`"] for c in table.columns)).alias("row")
    return table.select(own, *(table[f"`{column}`"].alias(name) for name, column in inputs.items()))


def finite_vector(vector: Column, scale: int) -> Column:
    """Whether a vector and all its components are there, and these are finite, also once multiplied by the scale."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < float("inf"), F.lit(False)))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def look_up(rows: DataFrame, found: DataFrame, key: str, largest: int = 32 << 20) -> DataFrame:
    """Adds the columns of a stored table with one row for each key, null where the key isn't in it; null keys are equal.

    The table is broadcast if its keys take up to so many bytes with 64 more a row. A larger one meets the
    rows in a shuffle, in which Spark splits keys with many rows.
    """
    size = found.agg(F.sum(F.coalesce(F.octet_length(F.col(key).cast("string")), F.lit(0)) + 64)).first()[0] or 0
    found = found.withColumnRenamed(key, "_key")
    both = rows.join(F.broadcast(found) if size <= largest else found, rows[key].eqNullSafe(found["_key"]), "left")
    return both.drop("_key")
