"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlift.sources.storage import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the folder named in ``spark.checkpoint.dir``.

    Spark removes the files when nothing refers to the table any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
