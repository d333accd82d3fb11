"""Written tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of what came before, and
    values that depend on the order of evaluation stay as first written.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
