"""Reading the text and vector tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import stable

BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sized(keys: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A table of keys for a join with whole texts: sent to every task if it has few rows, else joined by shuffling.

    The table is written and counted first, so the choice rests on its real size.
    """
    keys = stable(keys)
    return F.broadcast(keys) if keys.count() <= most_rows else keys
