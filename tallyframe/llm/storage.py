"""Intermediate results kept in the shared folder, so that a lost executor costs no rework."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallyframe.sources.tables import storage_root


def new_folder(df: DataFrame, name: str) -> str:
    """Path of a folder for one run, below the session's shared folder; it does not exist yet."""
    return f"{storage_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the written rows."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
