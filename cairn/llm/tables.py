"""Intermediate tables of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairn.session import state_folder


def saved(rows: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there.

    Cuts the lineage like a checkpoint, but in a compressed columnar form.
    """
    path = state_folder(rows.sparkSession, "tables")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
