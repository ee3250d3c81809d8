"""Parquet tables: reading the inputs and storing settlement outputs.

Inputs live as ``<dir>/<table>.parquet``. Settlement headers and details are
stored partitioned by ``settlement_date`` so a rerun of some days replaces
only those days' folders (dynamic partition overwrite) and readers of a date
range prune every other folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.schemas import ALL_SCHEMAS
from dayclose.session import freeze


class Tables:
    """Lazy access to the tables of one folder, each read with its declared schema.

    Reading is lazy: only the columns and rows a plan uses are scanned. Each
    table remembers where it is read from, so a run can tell whether it is
    about to replace files it still reads without listing them.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}
        self._sources: dict[str, str | None] = {}

    def path(self, name: str) -> str:
        """``<root>/<name><suffix>``: a file or a folder of files (suffix ``""`` for a run's store)."""
        return f"{self.root}/{name}{self.suffix}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path(name), name)
            self._sources[name] = self.path(name)
        return self._cache[name]

    def source(self, name: str) -> str | None:
        """Where ``name`` is read from; None for a frame given without its location."""
        if name in self._sources:
            return self._sources[name]
        return None if name in self._cache else self.path(name)

    def override(self, name: str, df: DataFrame, source: str | None = None) -> "Tables":
        """A view of the same folder with one table replaced (for reruns).

        ``source`` names the file or folder ``df`` reads, when it reads one.
        """
        other = Tables(self.spark, self.root, self.suffix)
        other._cache = dict(self._cache)
        other._sources = dict(self._sources)
        other._cache[name] = df
        other._sources[name] = source
        return other

    def take(self, other: "Tables", *names: str) -> "Tables":
        """A view of this folder with ``names`` read from ``other`` (a run's store, say)."""
        view = self
        for name in names:
            view = view.override(name, other[name], other.source(name))
        return view


def reads_under(tables: Tables, name: str, folder: str | None) -> bool:
    """Whether table ``name`` of ``tables`` is read from ``folder`` or below it.

    Known locations are compared as paths, which costs nothing at any table
    size. Only a frame given without its location is checked by its own file
    list.
    """
    if not folder:
        return False
    source = tables.source(name)
    if source is not None:
        return _under(source, folder)
    return any(_under(f, folder) for f in tables[name].inputFiles())


def _bare(path: str) -> str:
    """``path`` without a ``file:`` scheme; a relative local path made absolute, as Spark reads it."""
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):].rstrip("/")
    if "://" not in path and not path.startswith("/"):
        return os.path.abspath(path)
    return path.rstrip("/")


def _under(path: str, folder: str) -> bool:
    path, folder = _bare(path), _bare(folder)
    return path == folder or path.startswith(folder + "/")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their types."""
    schema = ALL_SCHEMAS.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a Parquet table; known tables are read with their declared schema.

    Giving the schema skips schema inference (a footer-reading job per table)
    and makes a column missing from the files read as NULL.
    """
    schema = ALL_SCHEMAS.get(name) if name else None
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = "settlement_date",
                replace: str = "partitions") -> None:
    """Store ``df`` as Parquet.

    ``replace="partitions"`` rewrites only the ``partition_by`` values present
    in ``df`` and leaves other dates' folders untouched; ``replace="all"``
    replaces the whole table.
    """
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
        if replace == "partitions":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.option("partitionOverwriteMode", "static")
    writer.mode("overwrite").save(path)


def write_partitioned(df: DataFrame, path: str, partition_by: str = "settlement_date") -> None:
    """Write partitioned by date, replacing only the dates present in ``df``.

    Rows are rebalanced on the date (``REBALANCE`` hint): adaptive execution
    sizes the write tasks from the shuffle statistics, splitting a large day
    (or one dominated by a single seller) across several tasks and packing
    small days together, so files stay near the advisory partition size.
    Unlike a range repartition it needs no sampling pass, which would compute
    the final stage of the upstream plan a second time.
    """
    write_table(df.hint("rebalance", partition_by), path, partition_by, replace="partitions")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def add_marker(spark: SparkSession, path: str) -> None:
    """Make an empty file. One whose name begins with an underscore is no part of the table it lies in."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(place, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last overwrite of the whole table at ``path`` has ended: Spark adds a marker file last."""
    return exists(spark, f"{path}/_SUCCESS")


def replace_days(df: DataFrame, path: str, first: dt.date, last: dt.date) -> None:
    """Store ``df`` partitioned by ``settlement_date`` so that it is all the table holds of [first, last].

    A dynamic overwrite leaves dates alone that ``df`` has no rows for, so earlier rows of such days are
    overwritten by an empty file each. The rows are staged first if the table has any of the days.
    """
    spark = df.sparkSession
    if not exists(spark, path):
        return write_partitioned(df, path)
    in_days = F.col("settlement_date").between(F.lit(first), F.lit(last))
    earlier = {row[0] for row in spark.read.parquet(path).where(in_days).select("settlement_date").distinct().collect()}
    if earlier:
        df = freeze(df, "staged")
        earlier -= {row[0] for row in df.select("settlement_date").distinct().collect()}
    write_partitioned(df, path)
    for day in sorted(earlier):
        df.where(F.lit(False)).drop("settlement_date").write.mode("overwrite").parquet(f"{path}/settlement_date={day}")


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    A file stream source wants a folder or a glob; this lets it read a table
    stored as one file as well as one stored as a folder of files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
