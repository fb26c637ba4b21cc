"""Prepares a document corpus for training, stage by stage.

Each stage takes the rows its predecessor kept and returns the rows to go on
with; the last returns token counts and digests.  ``run`` writes every stage's
result to the shared checkpoint folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import bpe, decontamination, repeats, simhash, toxicity
from farebox.llm.common import documents, id_remainder, written
from farebox.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects."""
    labels = read_table(spark, data_dir, "labels").where(id_remainder("doc_id", 3) != 1)
    return toxicity.drop_toxic(docs, toxicity.fit_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are at most 3 bits apart."""
    return simhash.keep_one_per_group(docs)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts later copies of repeated 200-byte strings out of the texts; the first copy stays."""
    return repeats.drop_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes and decodes the texts, and returns token counts and digests."""
    return bpe.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", drop_repeated_strings),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result over the ``documents`` table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
