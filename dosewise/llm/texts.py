"""Shared helpers: small Arrow slices of texts, and tables stored for reuse."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Texts of one slice are handled together; longer texts make smaller slices.
SLICE_BYTES = 2_000_000

# Everything but ASCII digits, letters and non-ASCII bytes becomes a space; A-Z becomes a-z.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """UTF-8 bytes of each text."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed now and kept as a table in the session's checkpoint folder.

    The cluster names that folder in ``spark.checkpoint.dir``. Only a session without one,
    such as a local test, gets a temporary folder. A table read back starts a new plan, with
    known sizes, so loops over stored tables do not slow down.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    path = f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
