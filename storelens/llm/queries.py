"""Each text, page, vector and chat operator applied to its whole table.

A job takes a session and the folder holding the tables, and returns one row
per item with the ids and digests that let its result be checked.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    html_text,
    impact_search,
    log_bilinear,
    mixing,
    neighbours,
    ngram_join,
    reply_trees,
    sharding,
    toxicity,
    vector_codes,
)
from storelens.llm.byte_bpe import ByteBpe
from storelens.session import run_folder
from storelens.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the rank file in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model of the rows not held out.

    The fifth of all documents whose ``crc32(doc_id) mod 5`` is 0 is held out.
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn(docs.where(~held_out), labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids and decode the ids again."""
    return encode_and_decode(read_table(spark, tables_dir, "documents"), rank_file())


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and decoded bytes."""
    bpe = ByteBpe(docs.sparkSession, ranks)
    return (
        docs.select("doc_id", bpe.encode(F.coalesce("text", F.lit(""))).alias("ids"))
        .withColumn("decoded", bpe.decode("ids"))
        .select(
            "doc_id",
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set and the near-duplicate group it is in."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = html_text.main_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a language model of the rows not held out.

    The tenth of all documents whose ``crc32(doc_id) mod 10`` is 0 is held out.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = log_bilinear.scores(docs, ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format plain conversations and read the result back from the written text."""
    written = reply_trees.format_branches(reply_trees.turns_as_tree(turns))
    read = written.select(
        F.col("tree_id").alias("conv_id"),
        reply_trees.read_turns(F.col("conversation")).alias("turns"),
        reply_trees.masked_text(F.col("conversation"), F.col("loss_spans")).alias("masked"),
        F.length("conversation").cast("long").alias("formatted_chars"),
    )
    told = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shuffle all documents into shards whose lengths differ by one row at most."""
    docs = read_table(spark, tables_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    written = sharding.shuffle_into_shards(docs, size, run_folder(spark, "shards"), shards)
    text = F.col("record.text")
    return written.select(
        "record.doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code every vector in eight bytes, with its error and that of all vectors of its label."""
    codes, books = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    return vector_codes.with_label_errors(codes).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item, by the weights of shared terms."""
    return impact_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
