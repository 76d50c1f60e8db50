"""One query for each corpus operator, over a folder of Parquet tables: documents, labels, embeddings and pages."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, common_lines, fill_in_middle, kd_shards, mixture, near_texts, near_vectors, phrases
from tickloom.llm import repeated_passages, token_shards, toxicity, url_rules, vector_search
from tickloom.workspace import new_job_dir

# Host and path of each url rule, and what it says.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Prose over tables, and English and the three other languages at two to one each.
MIXTURE = {("prose",): 0.9, ("table",): 0.1, ("prose", "en"): 2.0, ("table", "en"): 2.0}
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share most two-word runs."""
    return near_texts.near_duplicates(_table(spark, folder, "documents"), shingle_words=2, similarity=0.8)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = bpe.encode_and_decode(docs, _tokenizer("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from three quarters of the labels; held_out marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scores = model.score(docs.select("doc_id", "text"), ["doc_id"])
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", predicted)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links and its group, at a cosine of 0.95."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"), threshold=0.95)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), neighbours=5)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the mixture takes, once for each epoch."""
    docs = _table(spark, folder, "documents")
    return mixture.mix_sources(docs, MIXTURE).select("doc_id", "lang", "source", "epoch")


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each sequence of the documents' tokens was written, in training order."""
    path = new_job_dir(spark, "token-files")
    return token_shards.write_token_shards(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), path)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16 with near-equal bytes."""
    placed = kd_shards.kd_shards(_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url with the rule that decides it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur more than once."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = repeated_passages.without_repeats(docs, passage=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of that and of the text restored from it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    both = fill_in_middle.restore(fill_in_middle.rearrange(docs, seed=1, plain_percent=10, spm_percent=20))
    return both.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        _digest("output").alias("output_sha256"),
        _digest("restored").alias("restored_sha256"),
    )


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long lines that five documents or more have."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = common_lines.without_common_lines(docs, min_chars=40, min_documents=5)
    return cut.select("doc_id", "n_lines", "n_dropped", _digest("kept").alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to four words."""
    return phrases.collocations(_table(spark, folder, "documents"), min_count=30, top=2000, contained_percent=80)
