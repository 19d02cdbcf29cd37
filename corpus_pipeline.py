"""From raw documents to training batches, in four stages.

``run`` applies the stages to the table ``documents`` of a folder. Every stage is
written below ``spark.checkpoint.dir`` and read again before the next, so
a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrafoot.llm import language_id, queries, simhash, toxicity
from terrafoot.session import cut_lineage, job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without a letter and those whose language stays open; the
    languages are learned from the documents that name theirs."""
    language = language_id.classifier(language_id.learn(docs))
    return docs.where(~language("text")["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose toxicity, learned from the table ``labels``, reaches 0.7."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = toxicity.scorer(toxicity.learn(docs, labels))
    return docs.where(score("text")["score"] < queries.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each near-duplicate component: one with the smallest id, or
    one without an id where no row has any.

    Every row is a document of its own, also where rows share an id. Their keys are
    stored with them, because Spark may number rows anew each time it reads them.
    """
    keyed = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    components = simhash.near_duplicates(keyed.select(key.alias("key"), "text"), "key", shingle_words=3, distance=2)
    copies = components.where("doc_id._row != component_id._row").select("doc_id._row")
    return keyed.join(copies, "_row", "left_anti").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The padded training batch and position of every document left."""
    return queries.batches(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
