"""Raw documents to training tokens, in five stages that each start from the last one's written table.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. All but the
last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, queries
from tickloom.llm.mixture import mix_sources
from tickloom.llm.near_texts import near_duplicates
from tickloom.llm.repeated_passages import without_repeats
from tickloom.llm.tables import Scratch
from tickloom.llm.toxicity import fit_toxicity


# Passages of so many words that occur again go; they have a letter for each word, and blanks between.
WORDS = 51
SHORTEST = 2 * WORDS - 1


def _carried(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The columns a stage works on, and doc, the whole row, safe from the names a stage adds."""
    return docs.select(*columns, F.struct(*docs.columns).alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a model of the labelled ones doesn't find toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    # All columns but the text go by numbers, so that none can clash with the score.
    names = ["text" if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)]
    clean = model.score(docs.toDF(*names), names).where(F.col("score") < queries.TOXIC_FROM)
    return clean.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most five-word runs."""
    # Rows are named by id and text, as an id can be missing or stand for several texts.
    named = _carried(docs, F.xxhash64("doc_id", "text").alias("name"), "text")
    found = near_duplicates(named.select(F.col("name").alias("doc_id"), "text"), shingle_words=5, similarity=0.8)
    kept = found.where("kept").select(F.col("doc_id").alias("name")).distinct()
    return named.select("name", "doc").join(kept, "name", "left_semi").dropDuplicates(["name"]).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of over 50 words that occur more than once; those with nothing left go.

    A cut can fall inside a character where a text has no blanks; its other bytes go too.
    """
    cut = without_repeats(_carried(docs, "text"), passage=SHORTEST, words=WORDS)
    whole = F.size("spans") == 0
    rest = F.replace(F.call_function("make_valid_utf8", F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = cut.where(whole | (F.octet_length("kept") > 0)).withColumn("text", F.when(whole, F.col("text")).otherwise(rest))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the mixture of domains, languages and sources to train on; a repeated epoch repeats rows."""
    return mix_sources(_carried(docs, "text", "lang", "source"), queries.MIXTURE).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and ids: each document's tokens as little-endian unsigned 32-bit integers."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs.select("doc_id", "text"), path).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, writing each one's result before the next."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
