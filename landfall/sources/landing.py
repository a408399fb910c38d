"""The landing-zone snapshot: catalog, ledgers, listings and landed content as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.session import materialize, new_run_dir
from landfall.sources.storage import LINES, list_files, read_lines

# Tables of a landing-zone snapshot, one Parquet dataset each.
TABLE_NAMES = (
    "catalog_tables",
    "catalog_columns",
    "catalog_datasets",
    "source_defs",
    "copybooks",
    "ingest_requests",
    "request_status",
    "landed_files",
    "landed_lines",
    "mainframe_files",
    "measurements",
    "deliveries",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Landing:
    """Lazy access to the tables of one snapshot directory.

    ``Landing(spark, root).landed_lines`` is a plain DataFrame over ``root/landed_lines.parquet``. With ``text_root``,
    deliveries are text files in the directories below that path, and ``root`` holds the other tables.
    """

    def __init__(self, spark: SparkSession, root: str, text_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.text_root = text_root

    def delivered(self, directories: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Listing and lines of the deliveries, at least of those in ``directories(dir_path)``.

        Text files are read once, and only those directories; the lines are kept in the shared folder.
        """
        if self.text_root is None:
            return self.landed_files, self.landed_lines
        files = materialize(list_files(self.spark, self.text_root, directories))
        path = f"{new_run_dir(self.spark, 'delivered')}/lines"
        read_lines(files, self.text_root).write.parquet(path)
        return files, self.spark.read.schema(LINES).parquet(path)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
