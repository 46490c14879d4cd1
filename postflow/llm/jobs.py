"""Corpus jobs over a folder of Parquet tables: ``job(spark, base_dir)``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.decontaminate import find_benchmark_items
from postflow.llm.fingerprints import edit_sensitivity
from postflow.llm.jaccard import link_similar
from postflow.llm.language import identify_language, train_language
from postflow.llm.packing import pack_documents
from postflow.llm.pages import extract_main_text
from postflow.llm.quality import score_quality, train_quality
from postflow.llm.repeats import remove_repeats
from postflow.llm.samples import held_out
from postflow.llm.storage import tokenizer_path
from postflow.llm.token_files import read_token_files, write_token_files
from postflow.llm.toxicity import score_toxicity, train_toxicity
from postflow.llm.warc import CorruptArchive, mark_revisits, normalise_archives, read_index, read_records, write_archives
from postflow.session import new_state_dir
from postflow.sources.tables import read_table

#: Score from which a document counts as good.
GOOD_SCORE = 0.7


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the known ones."""
    docs = read_table(spark, base_dir, "documents")
    model = train_language(docs, docs.where(~held_out(F.col("doc_id"), 4, 2)).select("doc_id", F.col("lang").alias("label")))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited texts, and how alike they are."""
    return edit_sensitivity(read_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of every document and the number of its links."""
    return link_similar(read_table(spark, base_dir, "documents")).select("doc_id", "class_id", "n_links")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    return find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier as well."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four of five folds of the labels."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"), 5, 0))
    model = train_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from three of four folds of the labels."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"), 4, 2))
    model = train_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path())


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as binary token files and report what the files hold."""
    path = new_state_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path(), end_id=2)
    return read_token_files(spark, path)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives, make each record readable on its own and report what they hold.

    Pages with equal contents are stored once, with the greatest ``page_id``.
    """
    name, path = "urn:x-page:", new_state_dir(spark, "archives")
    captures = mark_revisits(read_table(spark, base_dir, "pages").select(
        F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"), F.col("html").alias("payload"), F.col("page_id").alias("rank")))
    archives = write_archives(captures, f"{path}/whole", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    if damaged := normalise_archives(archives, f"{path}/records").where("error is not null").head(1):
        raise CorruptArchive(f"{damaged[0]['archive']}: {damaged[0]['error']}")
    page_id = lambda record: F.expr(f"try_cast(substring({record}, {len(name) + 1}) as bigint)")
    return read_records(read_index(spark, f"{path}/records")).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))
