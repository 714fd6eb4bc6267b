"""Input tables of the claim jobs and the storage helpers the jobs write through."""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables a claim job reads, each stored as ``{data_dir}/{name}.parquet``.
SOURCE_TABLES = (
    "claim_lines", "claim_headers", "ndc_code_file", "drug_strengths",
    "diagnosis_codes", "unmatched_ndc_ledger",
)


@dataclass(frozen=True)
class ClaimSources:
    """Lazy readers of the raw claim lines and the lookup files of one folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{name}.parquet")

    @property
    def claim_lines(self) -> DataFrame:
        return self.table("claim_lines")

    @property
    def claim_headers(self) -> DataFrame:
        return self.table("claim_headers")

    @property
    def ndc_code_file(self) -> DataFrame:
        return self.table("ndc_code_file")

    @property
    def drug_strengths(self) -> DataFrame:
        return self.table("drug_strengths")

    @property
    def diagnosis_codes(self) -> DataFrame:
        return self.table("diagnosis_codes")

    @property
    def unmatched_ndc_ledger(self) -> DataFrame:
        """Ledger lines; a missing ledger reads as an empty one."""
        found = read_if_exists(self.spark, f"{self.data_dir.rstrip('/')}/unmatched_ndc_ledger.parquet")
        if found is None:
            return self.spark.createDataFrame([], "line string")
        return found


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """Read a stored table, or None when nothing is stored at ``path``."""
    reader = spark.read.format(fmt)
    try:
        df = (reader.schema(schema) if schema else reader).load(path)
        df.schema  # resolves the files now
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_table(spark: SparkSession, path: str, schema: str | None = None,
               columns: list[str] | None = None, fmt: str = "csv",
               header: bool = True) -> DataFrame:
    """Read a stored table: a headered CSV with a given schema (DDL text) or with
    inferred types, or any other format; optionally only some columns.

    Passing a schema avoids the extra pass that type inference makes over the
    whole file, and a column subset is pruned at the scan.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", str(header).lower())
        reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    elif schema:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*columns) if columns else df


def load_or_build(spark: SparkSession, path: str, build, fmt: str = "parquet") -> DataFrame:
    """The table stored at ``path``; when nothing is stored there, ``build()`` makes
    it, it is stored, and the stored copy is returned.

    A second call reads the stored table and does not build again.
    """
    found = read_if_exists(spark, path, fmt)
    if found is not None:
        return found
    write_table(build(), path, fmt)
    return spark.read.format(fmt).load(path) if fmt != "csv" else read_table(spark, path)


def write_years(df: DataFrame, path: str, year_col: str = "claim_year", fmt: str = "parquet") -> str:
    """Replace a table with one folder per load year; years without rows disappear.

    Rows of a year are brought together first, so a year has few files, and a large year
    is split over several tasks.
    """
    (df.hint("rebalance", year_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(year_col).format(fmt).save(path))
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> str:
    """Overwrite a table that no running job reads from."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", str(header).lower())
    writer.save(path)
    return path


@dataclass(frozen=True)
class Buckets:
    """Parquet tables whose rows lie in ``count`` buckets by the hash of ``column``.

    Grouping by the column, windows over it and joins of two such tables on it need no
    shuffle. Spark knows of buckets only through its catalog, so each folder is also a table
    there, named after its path; a session whose catalog lacks it adds it before reading.
    A bucket is written by one task: store only rows that are few for every value.
    """

    column: str
    count: int

    @classmethod
    def for_session(cls, spark: SparkSession, column: str) -> Buckets:
        """As many buckets as the session has shuffle partitions."""
        return cls(column, int(spark.conf.get("spark.sql.shuffle.partitions")))

    @staticmethod
    def table_name(path: str) -> str:
        return f"stored_{hashlib.sha1(path.encode()).hexdigest()[:20]}"

    def write(self, df: DataFrame, path: str) -> None:
        (df.repartition(self.count, self.column).write.format("parquet").option("path", path)
         .bucketBy(self.count, self.column).sortBy(self.column).saveAsTable(self.table_name(path)))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        name, location = self.table_name(path), path.replace("'", "\\'")
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{self.column}`) "
                      f"SORTED BY (`{self.column}`) INTO {self.count} BUCKETS LOCATION '{location}'")
        return spark.table(name)


class VersionedTable:
    """A table replaced by writing a new version and then switching to it.

    Each finished version adds one pointer file, and readers take the newest one. No
    pointer and no table is ever overwritten, so a reader always finds a whole version,
    also while the next one is written or after a job has died.
    """

    POINTER = "_current"

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet") -> None:
        self.spark = spark
        self.base = base.rstrip("/")
        self.fmt = fmt

    def current_path(self) -> str | None:
        pointer = read_if_exists(self.spark, f"{self.base}/{self.POINTER}", "json", "version string")
        if pointer is None:
            return None
        newest = pointer.agg(F.max("version")).first()[0]
        return f"{self.base}/{newest}" if newest else None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else self.spark.read.format(self.fmt).load(path)

    def write(self, df: DataFrame, partition_by: list[str] | None = None, buckets: Buckets | None = None) -> str:
        version = f"v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        path = f"{self.base}/{version}"
        if buckets:
            buckets.write(df, path)
            self._switch(version)
            return path
        writer = df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._switch(version)
        return path

    def _switch(self, version: str) -> None:
        pointer = self.spark.range(1, numPartitions=1).select(F.lit(version).alias("version"))
        pointer.write.mode("append").json(f"{self.base}/{self.POINTER}")


def append_new_keys(spark: SparkSession, new_rows: DataFrame, path: str, key: str | list[str]) -> DataFrame:
    """Append rows only for keys not already stored, and return the stored table.

    A key stored by an earlier run keeps its stored values (a restart never
    refreshes it), each key is stored once, and a rerun appends nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    stored = read_if_exists(spark, path)
    if stored is None:
        fresh = new_rows
    else:
        done = stored.select(*keys).distinct()
        fresh = new_rows.join(done, keys, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)

