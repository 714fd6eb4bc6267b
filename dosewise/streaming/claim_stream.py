"""Doses kept current while raw claim files arrive, with Structured Streaming.

Claim lines are read as a file stream. Each micro-batch is parsed with the load
year's layout, filtered to opioid codes and to same-day fills, and
deduplicated against every fill seen before in the same load year: the
deduplication key is the load year plus a SHA-256 digest of the parsed fields
(days supply as a number, the source file ignored), kept in the streaming
state store, so a repeat arriving in a later batch is still dropped while a
copy in another year's folder is kept. Strength join, MME and the daily dose
limit are stateless and run per batch. Output is appended to a table; the
checkpoint holds the source offsets and the duplicate state, so a restart
neither loses nor double-counts fills.

Fills may be loaded long after their date. ``run_late_dose_streams`` keeps those
that are still corrected by the stream apart from those left to the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dosewise.functions.dates import iso_date
from dosewise.operators import doses as dose_ops
from dosewise.operators.joins import broadcast_if_small
from dosewise.sources.claims import parse_claims
from dosewise.sources.codes import opioid_code_list
from dosewise.sources.layouts import Layouts
from dosewise.sources.tables import ClaimSources

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def fill_key(fields: list[str]) -> F.Column:
    """Digest of a fill's parsed fields; nulls and empty text stay distinct."""
    parts = [F.coalesce(F.col(c).cast("string").alias(c), F.lit("\u0000")) for c in fields]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


ON_TIME, CORRECTED, LEFT_TO_BATCH = "on_time", "corrected", "left_to_batch"
LATE_DAYS = 180


def load_handling(late_days: int = LATE_DAYS) -> F.Column:
    """How a fill is handled, from its date against 1 January of its load year: on time, up
    to ``late_days`` earlier and still corrected, or left to the batch job. Fills without a
    valid date are left to the batch job too."""
    day, load = iso_date("to_dt"), F.make_date("claim_year", F.lit(1), F.lit(1))
    return (F.when(day >= load, ON_TIME).when(day >= F.date_sub(load, late_days), CORRECTED)
            .otherwise(LEFT_TO_BATCH))


def stream_doses(lines: DataFrame, layouts: Layouts, opioid_codes: DataFrame,
                 drug_strengths: DataFrame, only: F.Column | None = None) -> DataFrame:
    """Streaming doses from a stream of raw claim lines, or of the fills that meet ``only``.

    The result over all batches equals :func:`dosewise.operators.doses.clean_doses`
    of :func:`dosewise.operators.doses.mme_conversion` over the whole table.
    """
    parsed = parse_claims(lines, layouts).rows
    codes = broadcast_if_small(opioid_codes.select("ndc").distinct())
    fills = dose_ops.same_day_fills(parsed.join(codes, "ndc", "left_semi"))
    if only is not None:
        fills = fills.where(only)
    fields = [c for c in fills.columns if c not in ("part_file", "dayssup")]
    typed = fills.select(*fields, F.expr("try_cast(dayssup AS DOUBLE)").alias("dayssup"))
    keyed = typed.withColumn("_fill", fill_key([*fields, "dayssup"]))
    unique = keyed.dropDuplicates(["claim_year", "_fill"]).drop("_fill")
    strengths = broadcast_if_small(dose_ops.first_strength_per_code(drug_strengths))
    d = F.col("dayssup")
    converted = (unique.join(strengths, "ndc", "inner")
                 .where((F.col("numerator_value") > 0) & (d >= 1) & (d < 999) & (F.floor(d) == d))
                 .withColumn("MME", (F.col("numerator_value") / d) * F.col("mme_conversion_factor")))
    return dose_ops.clean_doses(converted.select(*dose_ops.CONVERTED_COLUMNS))


def read_lines(spark: SparkSession, sources: ClaimSources, lines_path: str, files_per_batch: int = 16,
               base_path: str | None = None) -> DataFrame:
    """Stream of the claim-line parquet files under ``lines_path``, a folder or a file
    pattern; for a pattern, ``base_path`` names the folder it lies in."""
    reader = spark.readStream.schema(sources.claim_lines.schema).option("maxFilesPerTrigger", files_per_batch)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(lines_path)


def start_table_stream(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a table, each row exactly once. With ``available_now`` the query
    processes every file present and stops; otherwise it keeps polling for new files."""
    spark = rows.sparkSession
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_dose_stream(spark: SparkSession, sources: ClaimSources, lines_path: str, out_path: str,
                      checkpoint: str, files_per_batch: int = 16, available_now: bool = True,
                      base_path: str | None = None, only: F.Column | None = None) -> StreamingQuery:
    """Start the stream from claim lines to the doses table."""
    lines = read_lines(spark, sources, lines_path, files_per_batch, base_path)
    doses = stream_doses(lines, Layouts.from_headers(sources.claim_headers),
                         opioid_code_list(sources.ndc_code_file), sources.drug_strengths, only)
    return start_table_stream(doses, out_path, checkpoint, available_now)


def finished(*queries: StreamingQuery) -> None:
    """Wait for streams over the files present; an error of a stream is raised."""
    for query in queries:
        query.awaitTermination()


def run_dose_stream(spark: SparkSession, sources: ClaimSources, lines_path: str, out_path: str,
                    checkpoint: str, files_per_batch: int = 16,
                    base_path: str | None = None) -> DataFrame:
    """Process every claim file present, wait for the stream to finish, read its table."""
    finished(start_dose_stream(spark, sources, lines_path, out_path, checkpoint, files_per_batch,
                               base_path=base_path))
    return spark.read.parquet(out_path)


def run_rejected_stream(spark: SparkSession, sources: ClaimSources, lines_path: str, out_path: str,
                        checkpoint: str, base_path: str | None = None) -> DataFrame:
    """Keep the wrong-width lines that the dose stream leaves out, with their field counts."""
    lines = read_lines(spark, sources, lines_path, base_path=base_path)
    rejected = parse_claims(lines, Layouts.from_headers(sources.claim_headers), ["pat_id"]).rejected
    finished(start_table_stream(rejected, out_path, checkpoint))
    return spark.read.parquet(out_path)


def run_late_dose_streams(spark: SparkSession, sources: ClaimSources, lines_path: str, root: str,
                          late_days: int = LATE_DAYS, files_per_batch: int = 16,
                          base_path: str | None = None) -> DataFrame:
    """Doses of every claim file present, with their ``handling``.

    One stream stores on-time and corrected doses in ``{root}/doses``, another those left to
    the batch job in ``{root}/late_doses``. Each remembers only its own fills, and repeats
    of a fill always meet in the same stream, because they share date and load year.
    """
    late = load_handling(late_days) == LEFT_TO_BATCH
    finished(*[start_dose_stream(spark, sources, lines_path, f"{root}/{name}", f"{root}/{name}_checkpoint",
                                 files_per_batch, base_path=base_path, only=only)
               for name, only in (("doses", ~late), ("late_doses", late))])
    both = spark.read.parquet(f"{root}/doses").unionByName(spark.read.parquet(f"{root}/late_doses"))
    return both.withColumn("handling", load_handling(late_days))
