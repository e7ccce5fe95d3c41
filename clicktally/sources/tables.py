"""Reading the raw Parquet tables the jobs start from.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Column selection and filters written downstream reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a tables folder."""
    return spark.read.parquet(table_path(folder, name))
