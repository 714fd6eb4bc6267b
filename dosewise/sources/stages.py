"""Stages of a job whose stored results outlive the session that made them.

A stage is known by its name, its settings and everything it is made from: the state of the
input files and the keys of earlier stages. Its table is written to a new folder, and a
completion record is added once it is whole. Any later session that asks for the same stage
finds the record and reads the table. A killed run leaves no record for the stage it was in,
so that stage alone is run again, in another folder. No stored table is ever overwritten.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dosewise.sources.tables import Buckets, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A stored result: what it is made from, where it lies, and whether it was there already."""

    name: str
    key: str
    path: str
    reused: bool
    buckets: Buckets | None = None


def stage_key(name: str, made_from: Sequence[str]) -> str:
    return hashlib.sha1("\n".join([name, *made_from]).encode()).hexdigest()[:16]


@dataclass
class StageStore:
    """The stages below one folder that all sessions share."""

    spark: SparkSession
    root: str
    done: dict[str, Stage] = field(default_factory=dict)

    def folder(self, name: str, key: str, buckets: Buckets | None = None) -> str:
        """Where the versions of a stage's result lie."""
        return f"{self.root}/{name}/{key}" + (f"-{buckets.count}" if buckets else "")

    def run(self, name: str, made_from: Sequence[str | Stage], build: Callable[[], DataFrame],
            partition_by: list[str] | None = None, buckets: Buckets | None = None) -> Stage:
        """The stage's stored result; ``build`` is called only if there is none yet.

        ``made_from`` names all that the rows depend on. If two sessions run the same stage at
        once, both results are whole and later readers take the newer one. A result in
        ``buckets`` is kept apart from the same result in other buckets, but has the same key.
        """
        key = stage_key(name, [x.key if isinstance(x, Stage) else x for x in made_from])
        table = VersionedTable(self.spark, self.folder(name, key, buckets))
        path = table.current_path()
        reused = path is not None
        if not reused:
            start = time.perf_counter()
            path = table.write(build(), partition_by, buckets)
            log.info("stage %s took %.1f s", name, time.perf_counter() - start)
        self.done[name] = Stage(name, key, path, reused, buckets)
        return self.done[name]

    def read(self, name: str) -> DataFrame:
        """The table of a stage that this store has run or found."""
        stage = self.done[name]
        return stage.buckets.read(self.spark, stage.path) if stage.buckets else self.spark.read.parquet(stage.path)
