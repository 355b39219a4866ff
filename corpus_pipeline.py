"""Prepare a document corpus for training: clean, deduplicate, mix, tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run`` writes
it as Parquet to the shared checkpoint folder and the next stage reads it there.
All but the last return the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import mixing, ngram_join, toxicity
from storelens.llm.queries import encode_and_decode, rank_file
from storelens.llm.storage import stored
from storelens.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones holds to be toxic."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of several rows with that id one stays. Rows without an id only count as repeats
    if their texts are equal.
    """
    groups = ngram_join.near_duplicates(docs)
    others = groups.where("doc_id != component_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").withColumn("_nameless", F.when(F.col("doc_id").isNull(), F.col("text")))
    return kept.dropDuplicates(["doc_id", "_nameless"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeat_rows(docs, mixing.mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the text they decode to."""
    return encode_and_decode(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
