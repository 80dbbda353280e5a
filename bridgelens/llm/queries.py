"""The operators applied to whole tables of a folder, with compact results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.llm import alignment, bpe, decontamination, jaccard_join, language, nearest, pii, quality, sharding, token_files, toxicity, url_reputation
from bridgelens.llm.tables import read_table, written
from bridgelens.session import run_folder

SHARD_BYTES = 64 << 20
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _fold(folds: int):
    """Fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat benchmark items, with the edits between them."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold in three is kept out of training."""
    documents = read_table(spark, folder, "documents")
    known = language.train(documents.where(~F.coalesce(_fold(3) == 1, F.lit(False))))
    found = language.classify(documents, known)
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "sure")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by nine tenths."""
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"), k=3, percent=90)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard of at most SHARD_BYTES of text for every document."""
    return sharding.assign(read_table(spark, folder, "documents"), SHARD_BYTES, ["doc_id"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's url.

    A page shows the document whose number ends its path; the labels of that
    document say whether the page was bad: toxic or of low quality.
    """
    pages, labels = read_table(spark, folder, "pages"), read_table(spark, folder, "labels")
    shown = pages.select(url_reputation.host(F.col("url")).alias("host"), F.regexp_extract("url", r"/([0-9]{1,18})(?:\.[a-z]+)?/?(?:[?#]|$)", 1).alias("doc_id"))
    labels = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("string").alias("doc_id")).agg(F.max(F.greatest(F.col("toxic"), 1 - F.col("quality"))).alias("bad"))
    return url_reputation.judge(pages, shown.join(labels, "doc_id"), URL_RULES)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    found = bpe.encode(read_table(spark, folder, "documents"))
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """What token files of all documents hold, read back from them."""
    path = os.path.join(run_folder(spark, "token_files"), "ids")
    token_files.write_token_files(read_table(spark, folder, "documents"), path)
    return token_files.checksums(token_files.read_token_files(spark, path))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is kept out of training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    found = toxicity.score(documents, toxicity.train(documents, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    documents = read_table(spark, folder, "documents")
    found = pii.annotate(documents, pii.train(documents))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as long) n_{k}") for k in pii.KINDS]

    def listed(column: str):
        return F.concat_ws(",", F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    found = alignment.align(read_table(spark, folder, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.rate_links(found.withColumn("groups_sha256", digest).drop("groups"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one fold in five is kept out of training."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    described = written(quality.describe(read_table(spark, folder, "documents")), "described_texts")
    model = quality.train(described.join(labels.where(~held_out), "doc_id"))
    return quality.score(described, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
