"""General-purpose DataFrame, column expression and aggregation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def move_columns_first(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Put the named columns first, e.g. to restore column order after a join moves its keys to the front."""
    return df.select(*dict.fromkeys([*names, *df.columns]))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a projected expression into every filter that uses it, but never inlines through a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if there is none."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in cases.items()),
        F.lit(default),
    )


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in cases.items()))
    )


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def total_amount(value: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or 0 if there are no non-null values."""
    return sum_or_zero(value).cast(TOTAL_TYPE)


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_values(expression: str, values: Iterable[str]) -> Column:
    """Build ``expression IN (values)`` for long string lists, using one JVM call rather than one per value."""
    literals = ", ".join(map(sql_text, values))
    return F.expr(f"{expression} IN ({literals})") if literals else F.lit(False)


def safe_partition_value(column: str) -> Column:
    """Convert free text to a path-safe partition value: the text itself if it is safe, otherwise its hash.

    Store the original text in the rows as well, because the hash is not reversible.
    """
    text = F.col(column)
    return F.when(text.rlike(r"^[A-Za-z0-9][\w.-]{0,99}\z"), text).otherwise(
        F.concat(F.lit("x-"), F.sha1(text))
    )
