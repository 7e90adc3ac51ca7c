"""Read and write staging tables in a relational database over JDBC."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from adledger.session import new_scratch_path
from adledger.sources.files import Folder

URL_SETTING = "spark.adledger.jdbc.url"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC database: its URL, connection options such as the user, and connection limit."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in ``spark.adledger.jdbc.url``.

        The setting is optional in local mode, which falls back to a new embedded Derby database.
        That database opens no port and is accessible only from its own process.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        db_folder = Folder(spark, new_scratch_path(spark, "database"))
        db_folder.create()
        path = db_folder.path.removeprefix("file:")
        spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
        # Concurrent inserts only add contention in Derby, so use a single connection.
        return cls(f"jdbc:derby:{path}/staging;create=true", connections=1)

    def reload(self, table: str, df: DataFrame, max_attempts: int = 3) -> int:
        """Truncate a table, keeping its definition, then insert ``df`` and return the row count.

        The table is created if missing. A task that fails just after committing is retried and
        inserts duplicates, so the row count is verified and the load is retried on a mismatch.
        """
        expected_count = df.count()
        writer = df.write.options(
            truncate=True, batchsize=5_000, numPartitions=self.connections
        )
        for _ in range(max_attempts):
            writer.jdbc(self.url, table, "overwrite", dict(self.options))
            [actual_count] = self._ask(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
            )
            if actual_count == expected_count:
                log.info("Loaded %d rows into %s", actual_count, table)
                return actual_count
        raise RuntimeError(
            f"{table} holds {actual_count} rows after {expected_count} were sent"
        )

    def read(self, spark: SparkSession, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the date or numeric column ``split_by``."""
        bounds_query = (
            f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}'
        )
        lower_bound, upper_bound = self._ask(spark, bounds_query)
        reader = spark.read.option("fetchsize", 5_000)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=self.connections,
            )
        return reader.jdbc(self.url, table, properties=dict(self.options))

    def _ask(self, spark: SparkSession, query: str) -> tuple:
        reader = spark.read.format("jdbc").options(
            url=self.url, query=query, **self.options
        )
        return tuple(reader.load().first())
