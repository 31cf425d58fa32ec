"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from panelview.session import shared_folder


def fresh_folder(spark, kind: str) -> str:
    """A new, unused folder path of this run under the shared folder."""
    return f"{shared_folder(spark)}/panelview-llm/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than
    the step it was working on.
    """
    path = fresh_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
