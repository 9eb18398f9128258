"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pitlake.locations import Location, OwnedLocation

# For temporary Parquet that is read only once or twice: doubles the file size but halves the write time.
SCRATCH_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}

_current_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


class Scratch:
    """A set of scratch tables that can be deleted before the application ends.

    As a context manager, it owns the tables that ``materialize`` writes inside the block and deletes them on exit.
    Store results that must outlive the block in another ``Scratch``.
    """

    def __init__(self) -> None:
        self._folders: list[OwnedLocation] = []

    @staticmethod
    def current() -> Scratch:
        """Return the innermost active ``Scratch``, or else a new one whose tables last until the application ends."""
        return _current_scratch.get() or Scratch()

    def __enter__(self) -> Scratch:
        self._token = _current_scratch.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _current_scratch.reset(self._token)
        self.clear()

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        self._folders.append(create_scratch_folder(spark, "step"))
        path = str(self._folders[-1] / "rows")
        rows.write.options(**SCRATCH_PARQUET_OPTIONS).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store the result of the next loop iteration, then delete the previously stored tables."""
        stored_df = self.store(rows)
        self.clear(keep=1)
        return stored_df

    def clear(self, keep: int = 0) -> None:
        """Delete all tables except the ``keep`` most recent."""
        while len(self._folders) > keep:
            self._folders.pop(0).remove()


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedLocation:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends at the latest."""
    folder = (
        Location(spark, _get_checkpoint_root(spark))
        .qualified()
        .new_child(f"pitlake-{label}")
    )
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a table in the current ``Scratch`` and return a DataFrame that reads from it.

    Besides truncating the lineage, this enables column pruning in later steps and gives the optimizer
    accurate size statistics for choosing broadcast joins.
    """
    return Scratch.current().store(rows)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitlake-"))
    return sc.getCheckpointDir()
