"""Doses from claim lines whose header files may arrive after them.

Claim lines and header files are one stream. Every batch is stored as it came, and its lines
are read with the layouts known by then. Lines of a year without a header wait. When the
header arrives, or replaces another one, all stored lines of that year are read again with it.
Fills keep the layout that they were read with, so those of an outdated layout do not count.

A batch writes only folders of its own number. If it is repeated after a failure, it
replaces just what it wrote itself, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosewise.functions.text import load_year
from dosewise.operators import doses as dose_ops
from dosewise.sources.claims import is_claim_part, parse_claims
from dosewise.sources.codes import opioid_code_list
from dosewise.sources.layouts import Layouts, header_layout_rows
from dosewise.sources.tables import ClaimSources, read_if_exists

HEADERS, LINES, FILLS, REJECTED = "headers", "lines", "fills", "rejected"


def arrivals(spark: SparkSession, sources: ClaimSources, lines_path: str, headers_path: str,
             base_path: str | None = None, files_per_batch: int = 16) -> DataFrame:
    """One stream of claim lines and header files, as (is_header, file, text)."""
    def files(schema, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
        return (reader.option("basePath", base_path) if base_path else reader).parquet(path)

    lines = files(sources.claim_lines.schema, lines_path).where(is_claim_part("part_file"))
    headers = files(sources.claim_headers.schema, headers_path)
    return (lines.select(F.lit(False).alias("is_header"), F.col("part_file").alias("file"), F.col("line").alias("text"))
            .union(headers.select(F.lit(True), "header_file", "header_text")))


def _stored(spark: SparkSession, root: str, name: str, upto: int | None = None) -> DataFrame | None:
    """The rows of all batches, or of those up to a number; None before the first one."""
    if read_if_exists(spark, f"{root}/{name}") is None:
        return None
    rows = spark.read.option("mergeSchema", "true").parquet(f"{root}/{name}")
    return rows if upto is None else rows.where(F.col("batch") <= upto)


def _layout_keys(headers: DataFrame | None) -> dict[int, str]:
    """For each year with a header, its field names as one text."""
    if headers is None:
        return {}
    names = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "name"))), lambda x: x["name"]), "|")
    return {r[0]: r[1] for r in header_layout_rows(headers).groupBy("claim_year").agg(names).collect()}


def _of_years(years: list[int]) -> F.Column:
    return F.coalesce(F.col("claim_year").isin(years), F.lit(False)) if years else F.lit(False)


def store_batch(rows: DataFrame, batch: int, root: str, sources: ClaimSources) -> None:
    """Store a batch, and the fills and rejected lines that can be read since it arrived."""
    spark = rows.sparkSession

    def write(df: DataFrame, name: str, *by: str) -> None:
        df.write.mode("overwrite").partitionBy(*by).parquet(f"{root}/{name}/batch={batch}")

    write(rows.where("is_header").select(F.col("file").alias("header_file"), F.col("text").alias("header_text")), HEADERS)
    write(rows.where("NOT is_header").select(load_year("file").alias("claim_year"), F.col("file").alias("part_file"),
                                             F.col("text").alias("line")), LINES, "claim_year")
    headers = _stored(spark, root, HEADERS, batch)
    known, before = _layout_keys(headers), _layout_keys(headers.where(F.col("batch") < batch))
    changed = [year for year, key in known.items() if before.get(year) != key]
    lines = _stored(spark, root, LINES, batch)
    if lines is None or not known:
        return
    ready = lines.where(_of_years(changed) | (_of_years(list(known)) & (F.col("batch") == batch)))
    parsed = parse_claims(ready.select("part_file", "line"), Layouts.from_headers(headers))
    key = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.col("claim_year")].alias("layout")
    codes = opioid_code_list(sources.ndc_code_file)
    write(parsed.rows.join(codes, "ndc", "left_semi").select("*", key), FILLS)
    write(parsed.rejected.select("*", key), REJECTED)


def run_late_header_stream(spark: SparkSession, sources: ClaimSources, lines_path: str, headers_path: str, root: str,
                           base_path: str | None = None, files_per_batch: int = 16) -> DataFrame:
    """Process all files that have arrived, and return the doses as of now.

    The result equals the batch job's over the same files, in whatever order they came.
    Called again, it goes on from its checkpoint with new files only.
    """
    query = (arrivals(spark, sources, lines_path, headers_path, base_path, files_per_batch).writeStream
             .foreachBatch(lambda rows, batch: store_batch(rows, batch, root, sources))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_doses(spark, sources, root)


def _current(spark: SparkSession, root: str, name: str, known: dict[int, str]) -> DataFrame | None:
    """Stored rows that were read with their year's present layout."""
    rows = _stored(spark, root, name)
    if rows is None:
        return None
    layouts = spark.createDataFrame(list(known.items()), "claim_year int, layout string")
    return rows.join(F.broadcast(layouts), ["claim_year", "layout"], "left_semi").drop("layout", "batch")


def current_doses(spark: SparkSession, sources: ClaimSources, root: str) -> DataFrame:
    """Doses of all lines so far; years without a header are read with the fallback layout."""
    known = _layout_keys(_stored(spark, root, HEADERS))
    waiting = _stored(spark, root, LINES).where(~_of_years(list(known))).select("part_file", "line")
    fills = parse_claims(waiting, Layouts({})).rows.join(opioid_code_list(sources.ndc_code_file), "ndc", "left_semi")
    stored = _current(spark, root, FILLS, known)
    if stored is not None:
        fills = stored.unionByName(fills, allowMissingColumns=True)
    return dose_ops.clean_doses(dose_ops.mme_conversion(fills, sources.drug_strengths))


def current_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that do not fit the present layout of their year."""
    known = _layout_keys(_stored(spark, root, HEADERS))
    waiting = _stored(spark, root, LINES).where(~_of_years(list(known))).select("part_file", "line")
    rejected, stored = parse_claims(waiting, Layouts({}), ["pat_id"]).rejected, _current(spark, root, REJECTED, known)
    return rejected if stored is None else stored.unionByName(rejected)
