"""Each operator with production parameters over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (
    bpe,
    embedding_dedup,
    license_scan,
    mixing,
    neighbours,
    ngram_join,
    passages,
    resampling,
    spelling,
    toxicity,
    url_filter,
    warc,
)
from basketlens.session import run_folder

# Sites that are decided by name: the longest fitting rule wins.
SITE_RULES = [
    url_filter.Rule(url_filter.BLOCK, "net/"),
    url_filter.Rule(url_filter.ALLOW, "example.net/en/"),
    url_filter.Rule(url_filter.BLOCK, "example.com/de/"),
    url_filter.Rule(url_filter.ALLOW, "org/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_dedup.link_embeddings(_table(spark, folder, "embeddings"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with small sources lifted: shares by the square root of size."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with hashes of the ids and of what they decode to."""
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for one embedding in twenty."""
    return neighbours.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    archives = f"{run_folder(spark, 'warc')}/archives"
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.resolve_revisits(warc.read_archives(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    scanned = license_scan.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return scanned.select("doc_id", "licenses", "license_sentences")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their runs of five words."""
    return ngram_join.join_similar(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels; the rest is marked as held out."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")

    def held_out(key):
        return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0

    grammar = toxicity.fit_grammar(docs, labels.where(~held_out(labels["doc_id"])))
    return toxicity.score_toxicity(docs, grammar).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.filter_urls(pages, [*SITE_RULES, *url_filter.SPAM_RULES])
    return judged.select("page_id", "host", "path", "rule", "verdict")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents grouped by single edits; one word in 97 is misspelt on purpose."""
    return spelling.group_spellings(spelling.corpus_words(_table(spark, folder, "documents"), typo_every=97))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn towards the words of the benchmark texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 50 bytes that earlier ones hold."""
    left = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
