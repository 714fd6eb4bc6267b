"""File inventories, quarantined lines, previews and split balance on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from dosewise.plans import feature_job, label_job, reports


def test_folder_inventory_counts_every_line(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/claim_lines.parquet")
    year = F.regexp_extract("part_file", r"claims_(\d{4})/", 1).cast("int")
    want = {r["y"]: r["n"] for r in lines.groupBy(year.alias("y")).count()
            .withColumnRenamed("count", "n").collect()}
    got = {r["claim_year"]: r["lines"] for r in reports.folder_inventory(spark, odd_dir).collect()}
    assert got == want


def test_quarantined_lines_have_the_wrong_width(spark, odd_dir):
    rows = feature_job.quarantine_table(spark, odd_dir).collect()
    assert rows
    assert all(r["field_count"] != r["expected_count"] for r in rows)
    whole = feature_job.fully_rejected_files_table(spark, odd_dir).collect()
    assert all(r["lines"] == r["rejected"] for r in whole)


def test_preview_is_a_few_accepted_lines(spark, small_dir):
    assert reports.claim_preview(spark, small_dir, 5).count() == 5


def test_split_balance_covers_every_patient(spark, small_dir):
    labeled = label_job.labeled_dataset_table(spark, small_dir)
    rows = reports.class_balance_by_split(spark, small_dir).collect()
    assert {r["split"] for r in rows} == {"train", "test"}
    assert sum(r["rows"] for r in rows) == labeled.count()
    assert sum(r["positives"] for r in rows) == labeled.where("oud_label = 1").count()
