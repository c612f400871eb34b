"""Validate tables against a declared schema and upgrade older schema versions on read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.functions.rows import union_by_name
from frostline.session import create_small_df


@dataclass(frozen=True)
class ColumnComparison:
    """A column's expected and actual types. A type is None if the column is absent from that schema."""

    column_name: str
    expected_type: str | None
    actual_type: str | None

    @property
    def finding(self) -> str:
        if self.actual_type is None:
            return "missing"
        if self.expected_type is None:
            return "added"
        return "ok" if self.actual_type == self.expected_type else "retyped"

    @property
    def blocks_publish(self) -> bool:
        """Whether this is a breaking change that needs a new schema version. Added columns do not break readers."""
        return self.finding in ("missing", "retyped")

    def __str__(self) -> str:
        return f"{self.column_name} {self.finding} (expected {self.expected_type}, found {self.actual_type})"


def compare_schemas(expected: StructType, actual: StructType) -> list[ColumnComparison]:
    """Compare schemas by column name and type, ignoring column order and nullability."""
    expected_types, actual_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (expected, actual)
    )
    return [
        ColumnComparison(name, expected_types.get(name), actual_types.get(name))
        for name in {**expected_types, **actual_types}
    ]


def _count_nulls(table_name: str, df: DataFrame) -> DataFrame:
    null_counts = F.create_map(
        *(
            expr
            for name in df.columns
            for expr in (F.lit(name), F.count_if(F.isnull(df[name])))
        )
    )
    by_column = df.agg(null_counts.alias("counts")).select(
        F.explode("counts").alias("column_name", "null_rows")
    )
    return by_column.withColumn("table_name", F.lit(table_name))


def check_tables(tables: Mapping[str, DataFrame], expected: StructType) -> DataFrame:
    """Return one row per table and column with its schema finding and null count, scanning each table once."""
    findings = [
        {
            "table_name": table_name,
            **asdict(comparison),
            "finding": comparison.finding,
            "blocks_publish": comparison.blocks_publish,
        }
        for table_name, df in tables.items()
        for comparison in compare_schemas(expected, df.schema)
    ]
    null_counts = union_by_name(
        _count_nulls(table_name, df) for table_name, df in tables.items()
    )
    string_columns = [
        "table_name",
        "column_name",
        "expected_type",
        "actual_type",
        "finding",
    ]
    schema = (
        "".join(f"{name} string, " for name in string_columns)
        + "blocks_publish boolean"
    )
    findings_df = create_small_df(null_counts.sparkSession, findings, schema)
    return findings_df.join(null_counts, ["table_name", "column_name"], "left").select(
        *string_columns, "null_rows", "blocks_publish"
    )


@dataclass(frozen=True)
class SchemaVersion:
    """A versioned schema definition. ``renamed`` maps current column names to their names in this version."""

    number: int
    ddl: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def describes(self, schema: StructType) -> bool:
        return all(
            comparison.finding == "ok"
            for comparison in compare_schemas(self.schema, schema)
        )

    def upgrade(self, df: DataFrame, current_version: SchemaVersion) -> DataFrame:
        """Rename and cast this version's columns to the current schema. Columns added in later versions are null."""
        columns = []
        for target_field in current_version.schema:
            source_name = self.renamed.get(target_field.name, target_field.name)
            value = F.col(source_name) if source_name in df.columns else F.lit(None)
            columns.append(value.cast(target_field.dataType).alias(target_field.name))
        return df.select(*columns, F.lit(self.number).alias("schema_version"))
