"""The jobs of this package over a folder of tables.

Each takes the session and a folder with ``documents.parquet`` and its
companions, applies one operator to the whole table and returns one row per
document or per match. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import byte_bpe, decontaminate, language, licenses, lines, negatives, neighbours, resampling, secrets, shingles, substrings, token_counts, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the bytes that they decode to."""
    decoded = byte_bpe.round_trip(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind of those in plain sight, their digest, and the places of all, hidden ones included."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    plain = F.filter("secrets", lambda s: ~s.hidden)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity and first word."""
    return decontaminate.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that belong to later copies of repeated runs, one row per document and line."""
    return lines.repeated_lines(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or noticed in every document."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    named = F.array_distinct("phrases.label")
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.array_union(named, "notices")).alias("labels"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, held out by a checksum of their ids, are never learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near copies: three-word shingles, similarity 0.9 or more."""
    return shingles.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=90)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9 or more and its component, of which the first vector is kept."""
    found = neighbours.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that stand earlier are removed."""
    found = substrings.drop_repeated_substrings(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.begin)
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight by how its words resemble those of the benchmark, and the rank of the tenth that is drawn."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; the labels of every seventh are moved on by one, as after a mistaken annotation."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(_table(spark, data_dir, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, held out by a checksum of their ids, are never learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, data_dir, "labels").where(F.col("toxic").isNotNull() & ~held_out).select("doc_id", "toxic")
    labels = labels.hint("merge")  # labels grow with the documents, so they are never sent whole to every worker
    model = toxicity.train(docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
