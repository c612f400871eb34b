"""A relational source accessed over JDBC, using standard SQL with quoted identifiers."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

from frostline.operators.children import child_count_column
from frostline.plans.entity import Child, Entity, validate_identifiers
from frostline.plans.windows import TimeWindow

PARTITION_COLUMN_TYPES = (IntegralType, DateType, TimestampType)

# PostgreSQL statement that reclaims space from deleted rows and refreshes table statistics.
VACUUM_STATEMENT = "VACUUM (ANALYZE) {table}"

# Average number of parent rows per insert transaction.
INSERT_BATCH_ROWS = 500

_PARENT_DATE_COLUMN = "parent__date"
_INSERT_BATCH_COLUMN = "insert__batch"


def _quote_identifiers(*names: str) -> str:
    validate_identifiers(*names)
    return ", ".join(f'"{name}"' for name in names)


class JdbcSource:
    """Reads and writes the tables of one database schema.

    ``options`` are Spark JDBC options, such as user and password. ``connections`` caps the number of concurrent
    connections used to read or write a table, which limits the load on the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        schema: str | None = None,
        connections: int = 8,
    ) -> None:
        validate_identifiers(schema)
        self.spark = spark
        self._url = url
        self._options = {"fetchsize": "10000", **(options or {})}
        self._schema = schema
        self._connections = connections

    def _name(self, table: str) -> str:
        return (
            _quote_identifiers(table)
            if self._schema is None
            else f"{_quote_identifiers(self._schema)}.{_quote_identifiers(table)}"
        )

    def _read(self, relation: str, **options: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self._options)
        return reader.options(url=self._url, dbtable=relation, **options).load()

    def _range_of(self, table: str, column: str) -> tuple[Any, Any]:
        quoted_column = _quote_identifiers(column)
        return self._read(
            f'(SELECT MIN({quoted_column}) AS "low", MAX({quoted_column}) AS "high" FROM {self._name(table)}) t'
        ).first()

    def _read_in_parallel(
        self, relation: str, partition_column: str, lower_bound: Any, upper_bound: Any
    ) -> DataFrame:
        """Read a relation in parallel. The bounds only set the partition stride; they do not filter rows."""
        if isinstance(lower_bound, date):
            lower_bound, upper_bound = (
                f"{bound:%Y-%m-%d %H:%M:%S}" for bound in (lower_bound, upper_bound)
            )
        if lower_bound is None or lower_bound >= upper_bound:
            return self._read(relation)
        partition_options = {
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self._connections),
        }
        return self._read(
            relation, partitionColumn=partition_column, **partition_options
        )

    def _read_window(
        self, relation: str, partition_column: str, entity: Entity, window: TimeWindow
    ) -> DataFrame:
        start = window.start or self._range_of(entity.table, entity.date_column)[0]
        return self._read_in_parallel(relation, partition_column, start, window.end)

    def table(self, name: str) -> DataFrame:
        """Read a table, partitioning the read on its first integer, date or timestamp column."""
        unpartitioned_df = self._read(self._name(name))
        for field in unpartitioned_df.schema:
            if isinstance(field.dataType, PARTITION_COLUMN_TYPES):
                return self._read_in_parallel(
                    self._name(name), field.name, *self._range_of(name, field.name)
                )
        return unpartitioned_df

    def select(self, entity: Entity, window: TimeWindow) -> DataFrame:
        return entity.select(
            self._read_window(
                self._name(entity.table), entity.date_column, entity, window
            ),
            window,
        )

    def child_rows(self, entity: Entity, child: Child, window: TimeWindow) -> DataFrame:
        """Read the window's child rows, pushing the parent join down so that only those rows cross the network."""
        join_query = (
            f"(SELECT c.*, p.{_quote_identifiers(entity.date_column)} AS {_quote_identifiers(_PARENT_DATE_COLUMN)} "
            f"FROM {self._name(child.table)} c JOIN {self._name(entity.table)} p "
            f"ON p.{_quote_identifiers(entity.key)} = c.{_quote_identifiers(child.foreign_key)}) t"
        )
        child_df = self._read_window(join_query, _PARENT_DATE_COLUMN, entity, window)
        return child_df.filter(window.contains(_PARENT_DATE_COLUMN)).drop(
            _PARENT_DATE_COLUMN
        )

    def _connect(self) -> Any:
        """Open a connection for statements that the DataFrame API cannot express. It transfers no table rows."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self._url, properties)

    @contextmanager
    def _transactions(self) -> Iterator[Any]:
        """Yield a connection with serializable isolation, so that rows cannot change between check and delete."""
        with closing(self._connect()) as connection:
            connection.setTransactionIsolation(
                self.spark._jvm.java.sql.Connection.TRANSACTION_SERIALIZABLE
            )
            connection.setAutoCommit(False)
            yield connection

    @staticmethod
    def _commit(connection: Any, statements: Sequence[str]) -> list[int]:
        """Execute statements in one transaction and return the number of rows affected by each."""
        with closing(connection.createStatement()) as statement:
            try:
                row_counts = [statement.executeUpdate(sql) for sql in statements]
                connection.commit()
                return row_counts
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _staged(
        self,
        connection: Any,
        df: DataFrame,
        template_table: str,
        bigint_columns: Sequence[str] = (),
    ) -> Iterator[str]:
        """Write ``df`` from the executors to a temporary staging table with the column types of ``template_table``.

        ``bigint_columns`` are additional BIGINT columns, the first of which is indexed.
        """
        staging_name = f"frostline_{uuid.uuid4().hex[:16]}"
        staging_table = self._name(staging_name)
        template_columns = _quote_identifiers(
            *(column for column in df.columns if column not in bigint_columns)
        )
        ddl_statements = [
            f"CREATE TABLE {staging_table} AS SELECT {template_columns} FROM {self._name(template_table)} WITH NO DATA"
        ]
        ddl_statements += [
            f"ALTER TABLE {staging_table} ADD COLUMN {_quote_identifiers(column)} BIGINT"
            for column in bigint_columns
        ]
        if bigint_columns:
            ddl_statements.append(
                f"CREATE INDEX {_quote_identifiers(staging_name + '_batch')} ON {staging_table} ({_quote_identifiers(bigint_columns[0])})"
            )
        self._commit(connection, ddl_statements)
        try:
            writer = df.write.format("jdbc").mode("append").options(**self._options)
            writer.options(
                url=self._url,
                dbtable=staging_table,
                numPartitions=str(self._connections),
            ).save()
            yield staging_table
        finally:
            self._commit(connection, [f"DROP TABLE {staging_table}"])

    def _has_changed(
        self, entity: Entity, staging_table: str, compare_columns: Sequence[str]
    ) -> str:
        """Build a SQL predicate for staged rows that no longer match their source row or its child counts."""
        key = _quote_identifiers(entity.key)
        match_conditions = [f"p.{key} = {staging_table}.{key}"] + [
            f"(p.{column} = {staging_table}.{column} OR p.{column} IS NULL AND {staging_table}.{column} IS NULL)"
            for column in map(_quote_identifiers, compare_columns)
        ]
        change_conditions = [
            f"NOT EXISTS (SELECT 1 FROM {self._name(entity.table)} p WHERE {' AND '.join(match_conditions)})"
        ] + [
            f"{_quote_identifiers(child_count_column(child))} <> (SELECT COUNT(*) FROM {self._name(child.table)} c "
            f"WHERE c.{_quote_identifiers(child.foreign_key)} = {staging_table}.{key})"
            for child in entity.children
        ]
        return " OR ".join(change_conditions)

    def delete(self, entity: Entity, manifest_df: DataFrame) -> int:
        """Stage the manifest in the database, then delete its unchanged rows in one short transaction per batch."""
        compare_columns = [
            column
            for column in self._read(self._name(entity.table)).columns
            if column in manifest_df.columns
        ]
        bigint_columns = ["batch_start", *map(child_count_column, entity.children)]
        targets = [(child.table, child.foreign_key) for child in entity.children] + [
            (entity.table, entity.key)
        ]
        batches_df = manifest_df.select("batch_start").distinct().orderBy("batch_start")
        deleted_count = 0
        with (
            self._transactions() as connection,
            self._staged(
                connection,
                manifest_df.select(*compare_columns, *bigint_columns),
                entity.table,
                bigint_columns,
            ) as staging_table,
        ):
            has_changed = self._has_changed(entity, staging_table, compare_columns)
            for (batch_start,) in batches_df.toLocalIterator():
                batch_clause = (
                    f'FROM {staging_table} WHERE "batch_start" = {batch_start}'
                )
                keys_query = f"SELECT {_quote_identifiers(entity.key)} {batch_clause}"
                delete_statements = [
                    f"DELETE FROM {self._name(table)} WHERE {_quote_identifiers(key_column)} IN ({keys_query})"
                    for table, key_column in targets
                ]
                deleted_count += self._commit(
                    connection,
                    [f"DELETE {batch_clause} AND ({has_changed})", *delete_statements],
                )[-1]
        return deleted_count

    def _copy_absent(
        self, table: str, key: str, columns: Sequence[str], staging_table: str
    ) -> str:
        """Build an INSERT for staged rows whose key is not in the table. Callers may append conditions on ``s``."""
        target_table = self._name(table)
        key = _quote_identifiers(key)
        columns = _quote_identifiers(*columns)
        return (
            f"INSERT INTO {target_table} ({columns}) SELECT DISTINCT {columns} FROM {staging_table} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {target_table} t WHERE t.{key} = s.{key})"
        )

    def insert(
        self,
        entity: Entity,
        dfs_by_table: Mapping[str, DataFrame],
        batch_rows: int = INSERT_BATCH_ROWS,
    ) -> None:
        """Stage the rows so that task retries are safe, then insert them in one short transaction per batch.

        Rows are batched by a hash of the parent key, so a parent and its children are always in the same batch.
        """
        parent_df = dfs_by_table[entity.table]
        num_batches = max(1, math.ceil(parent_df.count() / batch_rows))
        key_type = parent_df.schema[entity.key].dataType
        with self._transactions() as connection, ExitStack() as stack:
            insert_statements = []
            for table, key in entity.keys.items():
                batch_expr = F.pmod(
                    F.xxhash64(F.col(entity.parent_keys[table]).try_cast(key_type)),
                    F.lit(num_batches),
                )
                batched_df = dfs_by_table[table].withColumn(
                    _INSERT_BATCH_COLUMN, batch_expr
                )
                staging_table = stack.enter_context(
                    self._staged(connection, batched_df, table, [_INSERT_BATCH_COLUMN])
                )
                insert_statements.append(
                    self._copy_absent(
                        table, key, dfs_by_table[table].columns, staging_table
                    )
                )
            for batch_number in range(num_batches):
                self._commit(
                    connection,
                    [
                        f"{sql} AND s.{_quote_identifiers(_INSERT_BATCH_COLUMN)} = {batch_number}"
                        for sql in insert_statements
                    ],
                )

    def reclaim(self, entity: Entity, sql_template: str = VACUUM_STATEMENT) -> None:
        """Run a maintenance statement on the entity's tables after a purge, outside any transaction."""
        for table in map(self._name, entity.tables):
            # Resolving the table schema makes Spark load the JDBC driver class that the connection needs.
            self._read(table)
            with (
                closing(self._connect()) as connection,
                closing(connection.createStatement()) as statement,
            ):
                statement.execute(sql_template.format(table=table))
