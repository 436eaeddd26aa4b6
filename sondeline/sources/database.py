"""JDBC access to a relational database such as PostgreSQL. The driver must be on the classpath."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sondeline.session import is_local, parallelism
from sondeline.sources.files import Folder
from sondeline.workspace import create_scratch_folder, unique_name

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.sondeline.jdbc."

# Retry policy for connecting to a database that is still starting.
CONNECT_ATTEMPTS = 10
CONNECT_RETRY_DELAY_SECONDS = 5.0

_INSERT_BATCH_SIZE = 10_000
_ROWS_PER_CONNECTION = 25_000
_DERBY_SETTINGS = {"storage.pageSize": "32768", "storage.logBufferSize": "1048576"}
_COLUMN_TYPES = {
    "string": "VARCHAR(1024)",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
}


def format_column_list(names: Sequence[str]) -> str:
    """Format column names as a quoted, comma-separated SQL list."""
    return ", ".join(f'"{name}"' for name in names)


class Database:
    """JDBC client. ``properties`` holds the user, the password and any Spark JDBC options.

    Table names are passed in lowercase and left unquoted, so the database's case folding applies.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_attempts: int = CONNECT_ATTEMPTS,
        retry_delay_seconds: float = CONNECT_RETRY_DELAY_SECONDS,
    ):
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._attempts = max_attempts
        self._pause = retry_delay_seconds

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a connection for short statements, retrying in case the database is starting."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        for attempt in range(1, self._attempts + 1):
            try:
                connection = java.sql.DriverManager.getConnection(self._url, properties)
                break
            except Py4JJavaError as error:
                if attempt == self._attempts:
                    raise ConnectionError(
                        f"No database after {attempt} attempts."
                    ) from error
                logger.warning(
                    "No database on attempt %d of %d.", attempt, self._attempts
                )
                sleep(self._pause)
        with closing(connection):
            yield connection

    def execute(self, *statements: str) -> None:
        """Execute statements that return no result set, in a single transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()

    def schemas(self) -> set[str]:
        """Return all schema names."""
        with self._connection() as connection:
            return {
                schema
                for (schema,) in _fetch_names(connection.getMetaData().getSchemas(), 1)
            }

    def tables(self) -> set[str]:
        """Return all table names, qualifying those outside the connection's current schema."""
        with self._connection() as connection:
            current_schema = (connection.getSchema() or "").lower()
            rows = _fetch_names(
                connection.getMetaData().getTables(None, None, "%", None), 2, 3
            )
        return {
            table if schema == current_schema else f"{schema}.{table}"
            for schema, table in rows
        }

    def ensure_schema(self, name: str) -> None:
        """Create the schema if it does not exist."""
        if name not in self.schemas():
            self.execute(f"CREATE SCHEMA {name}")

    def ensure_tables(
        self, names: Sequence[str], schema: str, indexes: Sequence[Sequence[str]] = ()
    ) -> None:
        """Create any missing tables from a Spark DDL schema, along with their indexes."""
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        columns = ", ".join(
            f'"{name}" {_COLUMN_TYPES[dtype]}' for name, dtype in types.items()
        )
        statements = []
        for table in sorted(set(names) - self.tables()):
            statements.append(f"CREATE TABLE {table} ({columns})")
            for index in indexes:
                name = "_".join([table.rpartition(".")[2], *index])
                statements.append(
                    f"CREATE INDEX {name} ON {table} ({format_column_list(index)})"
                )
        self.execute(*statements)

    @contextmanager
    def staging_tables(self, count: int, schema: str) -> Iterator[list[str]]:
        """Create uniquely named staging tables and drop them on exit."""
        names = [unique_name("staging") for _ in range(count)]
        self.ensure_tables(names, schema)
        try:
            yield names
        finally:
            self.execute(*(f"DROP TABLE {name}" for name in names))

    def integers(self, query: str) -> list[int]:
        """Run a single-row query and return its values as integers, with nulls as zero."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def count(self, table: str) -> int:
        """Return the number of rows in a table."""
        return self.integers(f"SELECT COUNT(*) FROM {table}")[0]

    def connections_for(self, row_count: int) -> int:
        """Return the connection count for ``row_count`` rows, capped by ``numPartitions``."""
        max_connections = int(
            self._properties.get("numPartitions", parallelism(self.spark))
        )
        return min(row_count // _ROWS_PER_CONNECTION + 1, max_connections)

    def stage(self, table: str, df: DataFrame, row_count: int) -> str:
        """Load ``row_count`` distinct rows into a staging table and return a SQL table expression.

        If an executor is lost just after its task commits, Spark retries the task and inserts
        duplicates. The returned expression then deduplicates them, which avoids a reload.
        """
        options = {"batchsize": str(_INSERT_BATCH_SIZE), **self._properties}
        num_connections = self.connections_for(row_count)
        df = df.repartition(num_connections) if num_connections > 1 else df.coalesce(1)
        df.write.jdbc(self._url, table, "append", options)
        return (
            table
            if self.count(table) == row_count
            else f"(SELECT DISTINCT * FROM {table})"
        )

    def read(self, table: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a table or an aliased subquery. Filters are pushed down to the database.

        ``predicates`` are SQL conditions that each define one partition.
        """
        options = {"fetchsize": str(_INSERT_BATCH_SIZE), **self._properties}
        return self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=options
        )

    def read_in_ranges(self, table: str, column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on an indexed, non-null integer column."""
        name = format_column_list([column])
        row_count, low, high = self.integers(
            f"SELECT COUNT(*), MIN({name}), MAX({name}) FROM {table}"
        )
        num_partitions = self.connections_for(row_count)
        bounds = [
            low + (high - low + 1) * i // num_partitions
            for i in range(1, num_partitions)
        ]
        starts = ["1 = 1", *(f"{name} >= {bound}" for bound in bounds)]
        ends = [*(f"{name} < {bound}" for bound in bounds), "1 = 1"]
        return self.read(
            table, [f"{start} AND {end}" for start, end in zip(starts, ends)]
        )


def _fetch_names(result_set, *columns: int) -> list[tuple[str, ...]]:
    names = []
    with closing(result_set):
        while result_set.next():
            names.append(
                tuple(
                    (result_set.getString(column) or "").lower() for column in columns
                )
            )
    return names


def database_from_config(spark: SparkSession, url: str | None = None) -> Database:
    """Build a ``Database`` from the session's ``spark.sondeline.jdbc.*`` settings.

    ``url`` overrides the configured URL; the other settings are passed as connection properties.
    A local session without a URL falls back to a new embedded Derby database, which other
    processes cannot access.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    configured_url = settings.pop("url", None)
    if url or configured_url:
        return Database(spark, url or configured_url, settings)
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    scheme, _, folder = Folder(
        spark, create_scratch_folder(spark, "database")
    ).uri.partition(":")
    if scheme != "file":
        return Database(spark, f"jdbc:derby:memory:{unique_name('wells')};create=true")
    for name, value in {
        "stream.error.file": f"{folder}/derby.log",
        **_DERBY_SETTINGS,
    }.items():
        spark._jvm.java.lang.System.setProperty(f"derby.{name}", value)
    return Database(spark, f"jdbc:derby:{folder}/wells;create=true")
