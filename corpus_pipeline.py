"""From raw documents to token ids for training, in five stages.

Every stage works on all documents that the stage before it has kept, and is
stored before the next one reads it. ``run`` applies them to a folder's
``documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import byte_bpe, decontaminate, language, lines, shingles
from tallyspark.sinks.workspace import run_directory


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents whose language is recognised; those without text or letters, or of no known language, go."""
    model = language.train(docs)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language.identify_languages(rows, model, key="row").where("accepted").select("row.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes later copies of repeated runs of lines, and documents of which nothing else is left."""
    rest = lines.drop_repeated_lines(docs)
    kept = rest.where((F.col("lines_dropped") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.when(F.col("lines_dropped") == 0, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    copies = shingles.near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def decontaminate_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text; a null text has no ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    encoded = byte_bpe.encode_checked(rows, ranks, key="row")
    return encoded.select("row.*", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "exact")


STAGES = [
    ("language", identify_language),
    ("lines", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate_benchmark),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is stored below the session's shared folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_directory(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
