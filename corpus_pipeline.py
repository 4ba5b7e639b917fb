"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, one of each group of near copies stays, documents that
repeat benchmark items go, credentials are masked, and the rest is packed.
Every stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.credentials import mask_secrets
from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.inputs import read_table
from panelcast.llm.packing import pack_documents
from panelcast.llm.similarity import keep_one_of_each
from panelcast.llm.toxicity import drop_toxic
from panelcast.session import stable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The smallest id of each group of documents that share four fifths of their runs of five words."""
    return keep_one_of_each(docs, size=5, percent=80)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their credentials masked."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_copies),
    ("secret scan", remove_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stable(stage(spark, docs, sf_dir))
    return docs
