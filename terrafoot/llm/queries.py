"""The operators applied to whole tables with production parameters.

Every function takes the session and the folder that holds the tables as
parquet, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafoot.llm import (
    byte_bpe,
    hash_ring,
    hidden_markov,
    importance,
    language_id,
    length_buckets,
    minhash,
    prefix_forest,
    sentencepiece_codec,
    simhash,
    source_divergence,
    toxicity,
)

#: From this probability on, a text or sentence counts as toxic.
TOXIC = 0.7


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one fold, drawn by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the near-duplicate component it belongs to:
    3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(_documents(spark, folder), shingle_words=3, distance=2)


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from
    them, to compare tokenised copies of a corpus without moving them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode(_documents(spark, folder), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_documents(spark, folder), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def target_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn for words like those of ``benchmark``."""
    docs = importance.feature_buckets(_documents(spark, folder))
    target = importance.feature_buckets(spark.read.parquet(f"{folder}/benchmark.parquet").withColumn("doc_id", F.lit(None)))
    gains = importance.bucket_gains(importance.bucket_counts(docs), importance.bucket_counts(target))
    drawn = importance.draw(importance.weigh(docs, gains), percent=25, least_words=20, seed=7)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_word_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the terms that mark each."""
    return source_divergence.divergence(_documents(spark, folder), least_texts=10, top=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them;
    ``held_out`` marks the rest, on which accuracy can be measured."""
    docs = _documents(spark, folder).withColumn("held_out", _in_fold(4, 2))
    predict = language_id.classifier(language_id.learn(docs.where(~F.col("held_out"))))
    return docs.select("doc_id", "held_out", predict("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from the
    labels of two thirds of the ids; ``held_out`` marks the rest."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~_in_fold(3, 1))
    score = toxicity.scorer(toxicity.learn(docs, labels))
    return docs.select("doc_id", _in_fold(3, 1).alias("held_out"), score("text").alias("s")).select(
        "doc_id",
        "held_out",
        "s.score",
        (F.col("s.score") >= TOXIC).cast("int").alias("predicted"),
        F.filter("s.sentences", lambda x: x["score"] >= TOXIC).alias("toxic_sentences"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 24 shards whose counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return hash_ring.place(rows, "doc_id", shards=24, order=["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The padded training batch and position of every document."""
    return batches(_documents(spark, folder))


def batches(docs: DataFrame) -> DataFrame:
    """Batches of 65,536 tokens in 16 length buckets; tokens are words and an end."""
    rows = docs.select("doc_id", length_buckets.word_tokens(F.col("text")).alias("n_tokens"))
    return length_buckets.pack(rows, "n_tokens", "doc_id", token_budget=65_536, buckets=16)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a hidden Markov model and under word
    frequencies alone, learned from six sevenths of the ids; ``held_out`` marks
    the rest, on which the two can be compared."""
    docs = _documents(spark, folder)
    learned = docs.where(~_in_fold(7, 2))
    counts = hidden_markov.count_words(learned)
    scored = hidden_markov.score(docs, counts, hidden_markov.train(learned, counts))
    return scored.select("doc_id", _in_fold(7, 2).alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors, by cosine, of every vector whose id is a multiple of 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return prefix_forest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprint of every document, of an edited text, and their likeness."""
    return minhash.with_neighbours(_documents(spark, folder))
