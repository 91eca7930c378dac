"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from backstitch.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in a new shared folder and read back; smaller on disk than a checkpoint."""
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
