"""Driver loops over DataFrames that repeat set-based steps.

Each round's state is cut from its lineage with a reliable ``checkpoint()``
into the session's shared checkpoint folder, so plans do not grow with the
number of rounds and a lost executor never forces a recompute from round 1.
Only scalars (a convergence measure) travel back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bramble.session import ensure_checkpoint_dir, work_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Work that later steps use more than once then runs once, and a lost
    executor costs a re-read instead of a recompute. Unlike cached data, the
    table belongs to this run alone: a later run over changed input never
    sees it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
