"""Named stores that tables are read from and written to.

Three kinds share one small interface:

* :class:`FolderStore` - a folder holding one Parquet dataset per table
  (``<root>/<table>.parquet``), as operational exports arrive.
* :class:`CatalogStore` - a database of the Spark catalog.
  :meth:`CatalogStore.attach` registers a folder's datasets as external
  tables without copying them, so SQL can run over them by name.
* :class:`JdbcStore` - a PostgreSQL, MySQL or other JDBC database.

Overwrites of catalog tables go through :func:`martworks.sources.materialize.materialize`,
which writes a staging table first and swaps it in only when it is complete.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.session import new_database


@dataclass(frozen=True)
class Partitioning:
    """Parallel JDBC read: a numeric or date column, its expected range and a task count.

    Bounds only set the stride of the ranges; rows outside them are still read.
    """

    column: str
    lower: int | str
    upper: int | str
    num_partitions: int


class Store:
    """A place that holds named tables."""

    def read(self, spark: SparkSession, table: str, partitioning: Partitioning | None = None) -> DataFrame:
        raise NotImplementedError

    def write(self, df: DataFrame, table: str, mode: str = "overwrite", keep_schema: bool = False) -> None:
        raise NotImplementedError

    def exists(self, spark: SparkSession, table: str) -> bool:
        raise NotImplementedError

    def identity(self, table: str) -> str:
        """A string naming the physical table, used to refuse self-copies."""
        raise NotImplementedError


@dataclass(frozen=True)
class FolderStore(Store):
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, spark, table, partitioning=None):
        return spark.read.parquet(self.path(table))

    def write(self, df, table, mode="overwrite", keep_schema=False):
        df.write.mode(mode).parquet(self.path(table))

    def exists(self, spark, table):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path))

    def identity(self, table):
        return f"folder:{self.path(table)}"


@dataclass(frozen=True)
class CatalogStore(Store):
    database: str

    @staticmethod
    def create(spark: SparkSession, label: str) -> "CatalogStore":
        """A new, empty database under the session's checkpoint folder."""
        return CatalogStore(new_database(spark, label))

    @staticmethod
    def attach(spark: SparkSession, root: str, tables: list[str] | tuple[str, ...], label: str = "source") -> "CatalogStore":
        """Register ``<root>/<table>.parquet`` datasets as external tables of a new database.

        Nothing is copied and nothing is written next to the data; the tables
        read the files where they are.
        """
        store = CatalogStore.create(spark, label)
        folder = FolderStore(root)
        for t in tables:
            spark.sql(f"CREATE TABLE {store.qualified(t)} USING parquet LOCATION '{folder.path(t)}'")
        return store

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def read(self, spark, table, partitioning=None):
        # Appends may come from other sessions (a streaming query's), whose
        # writes do not invalidate this session's cached file listing.
        spark.catalog.refreshTable(self.qualified(table))
        return spark.table(self.qualified(table))

    def refresh(self, spark: SparkSession, table: str) -> None:
        """Drop cached file listings of ``table`` in this session."""
        spark.catalog.refreshTable(self.qualified(table))

    def write(self, df, table, mode="overwrite", keep_schema=False):
        from martworks.sources.materialize import materialize

        if mode == "overwrite":
            if keep_schema and self.exists(df.sparkSession, table):
                declared = df.sparkSession.table(self.qualified(table)).schema
                df = df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
            materialize(df, self, table)
        elif mode == "append":
            if self.exists(df.sparkSession, table):
                declared = df.sparkSession.table(self.qualified(table)).columns
                df.select(*declared).write.insertInto(self.qualified(table))
            else:
                df.write.mode("append").saveAsTable(self.qualified(table))
            # Other sessions (a streaming query's, say) may hold the old file listing.
            df.sparkSession.catalog.refreshTable(self.qualified(table))
        elif mode == "ignore":
            if not self.exists(df.sparkSession, table):
                df.write.mode("ignore").saveAsTable(self.qualified(table))
        else:
            raise ValueError(f"unsupported write mode {mode!r}")

    def exists(self, spark, table):
        return bool(spark.catalog.tableExists(f"`{self.database}`.`{table}`"))

    def identity(self, table):
        return f"catalog:{self.database}.{table}".lower()

    def sql(self, spark: SparkSession, statement: str) -> DataFrame:
        """Run one query with unqualified names resolved in this database.

        The session's current database is switched only while the statement is
        analysed and then restored; threads sharing one session should not
        call this at the same time.
        """
        previous = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(self.database)
        try:
            return spark.sql(statement)
        finally:
            spark.catalog.setCurrentDatabase(previous)


# JDBC URL scheme and driver class per connection type.
JDBC_DRIVERS = {
    "postgres": ("postgresql", "org.postgresql.Driver"),
    "mysql": ("mysql", "com.mysql.cj.jdbc.Driver"),
}


@dataclass(frozen=True)
class JdbcStore(Store):
    """A JDBC database; credentials travel as options, never inside the URL."""

    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000
    batch_size: int = 10_000
    # Most connections a write opens; None leaves it to the frame's partitioning.
    write_partitions: int | None = None

    @staticmethod
    def for_connection(conn_type: str, host: str, port: int, database: str, user: str | None = None,
                       password: str | None = None, extras: dict[str, str] | None = None) -> "JdbcStore":
        """Build a store from the parts of a named connection; extras become driver properties."""
        scheme, driver = JDBC_DRIVERS[conn_type]
        return JdbcStore(f"jdbc:{scheme}://{host}:{port}/{database}", driver, user, password, dict(extras or {}))

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        return opts

    def read_options(self, table: str, partitioning: Partitioning | None = None) -> dict[str, str]:
        opts = {**self.options(), "dbtable": table, "fetchsize": str(self.fetch_size),
                "preferTimestampNTZ": "true"}
        if partitioning is not None:
            opts.update({
                "partitionColumn": partitioning.column,
                "lowerBound": str(partitioning.lower),
                "upperBound": str(partitioning.upper),
                "numPartitions": str(partitioning.num_partitions),
            })
        return opts

    def read(self, spark, table, partitioning=None):
        return spark.read.format("jdbc").options(**self.read_options(table, partitioning)).load()

    def query(self, spark: SparkSession, statement: str, partitioning: Partitioning | None = None) -> DataFrame:
        if partitioning is None:
            opts = {**self.options(), "query": statement, "fetchsize": str(self.fetch_size),
                    "preferTimestampNTZ": "true"}
            return spark.read.format("jdbc").options(**opts).load()
        return self.read(spark, f"({statement}) AS q", partitioning)

    def write_options(self, table: str, keep_schema: bool) -> dict[str, str]:
        opts = {**self.options(), "dbtable": table, "batchsize": str(self.batch_size)}
        if keep_schema:
            opts["truncate"] = "true"
        if self.write_partitions:
            opts["numPartitions"] = str(self.write_partitions)
        return opts

    def write(self, df, table, mode="overwrite", keep_schema=False):
        df.write.format("jdbc").options(**self.write_options(table, keep_schema)).mode(mode).save()

    def exists(self, spark, table):
        try:
            self.query(spark, f"SELECT 1 FROM {table} WHERE 1 = 0").schema
            return True
        except Exception:
            return False

    def identity(self, table):
        return f"jdbc:{self.url}/{table}".lower()


def read_table(spark: SparkSession, store: Store, table: str, partitioning: Partitioning | None = None) -> DataFrame:
    """Read a whole table from a named store, in parallel where the store allows it."""
    return store.read(spark, table, partitioning)


def read_query(spark: SparkSession, store: Store, statement: str, partitioning: Partitioning | None = None) -> DataFrame:
    """Return the rows of a SELECT statement run on a store."""
    if isinstance(store, JdbcStore):
        return store.query(spark, statement, partitioning)
    if isinstance(store, CatalogStore):
        return store.sql(spark, statement)
    raise TypeError(f"{type(store).__name__} cannot run SQL")


def write_table(df: DataFrame, store: Store, table: str, mode: str = "overwrite", keep_schema: bool = False) -> None:
    """Write a frame to a store's table: replace it (by default with the frame's schema) or append.

    A replacement whose input reads the target itself is refused before
    anything runs, because the target would be emptied before it is read.
    """
    if mode == "overwrite" and _reads_table(df, store, table):
        raise ValueError(f"refusing to overwrite {table!r} with a frame that reads it")
    store.write(df, table, mode=mode, keep_schema=keep_schema)


def _reads_table(df: DataFrame, store: Store, table: str) -> bool:
    """Whether ``df``'s plan scans ``store``'s ``table``, by the scanned table's name, root folder or options."""
    plan = df._jdf.queryExecution().analyzed()
    plans = [plan, *_items(plan.subqueriesAll())]
    return any(_scans(leaf, df.sparkSession, store, table) for p in plans for leaf in _items(p.collectLeaves()))


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _scans(leaf, spark: SparkSession, store: Store, table: str) -> bool:
    if leaf.getClass().getSimpleName() != "LogicalRelation":
        return False
    relation = leaf.relation()
    kind = relation.getClass().getSimpleName()
    if isinstance(store, CatalogStore):
        held = leaf.catalogTable()
        if held.isEmpty():
            return False
        name = held.get().identifier()
        database = name.database().get() if name.database().isDefined() else ""
        return f"{database}.{name.table()}".lower() == f"{store.database}.{table}".lower()
    if isinstance(store, FolderStore) and kind == "HadoopFsRelation":
        path = spark._jvm.org.apache.hadoop.fs.Path(store.path(table))
        target = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()
        return any(f"{root.toString()}/".startswith(f"{target}/") for root in _items(relation.location().rootPaths()))
    if isinstance(store, JdbcStore) and kind == "JDBCRelation":
        options = relation.jdbcOptions()
        return options.url() == store.url and mentions(options.tableOrQuery(), table)
    return False


def mentions(source: str, table: str) -> bool:
    """Whether a JDBC source, a table's name or a query in brackets, names ``table`` as a whole word."""
    plain = re.sub(r"[`\"\[\]]", "", source).lower()
    name = re.escape(re.sub(r"[`\"\[\]]", "", table).lower())
    return re.search(rf"(?<![\w$]){name}(?![\w$])", plain) is not None


def partitioning_for(spark: SparkSession, store: Store, table: str, column: str, num_partitions: int) -> Partitioning | None:
    """Parallel-read settings for ``table``, with bounds from one MIN/MAX query.

    Only JDBC reads need them; other stores split their scans by themselves
    and get ``None``.  An empty table also gets ``None``.
    """
    if not isinstance(store, JdbcStore):
        return None
    bounds = store.query(spark, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").first()
    if bounds is None or bounds["lo"] is None:
        return None
    return Partitioning(column, bounds["lo"], bounds["hi"], num_partitions)
