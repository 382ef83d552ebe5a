"""Queries that apply each operator to a full corpus table, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, sha2, trim

from starloom.llm.corpus import read_corpus
from starloom.llm.decontamination import flag_contamination
from starloom.llm.jaccard_join import cluster_similar_documents
from starloom.llm.language import identify_languages, fit_language_model
from starloom.llm.line_dedup import delete_repeated_lines
from starloom.llm.substring_dedup import remove_repeated_substrings
from starloom.llm.tokenization import encode
from starloom.llm.toxicity import fit_lexicon, score_toxicity
from starloom.llm.web_archive import archive_pages, list_archive
from starloom.storage.scratch import create_scratch_folder


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_corpus(spark, data_dir, "documents")
    return cluster_similar_documents(docs, shingle_words=3, threshold=0.9).drop(
        "version"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed runs."""
    cleaned = delete_repeated_lines(read_corpus(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_deleted", "repeated_runs")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans of 13 or more words seen in an earlier document and hash the remaining text."""
    cleaned = remove_repeated_substrings(
        read_corpus(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    kept_sha256 = sha2(normalized_text, 256)
    return cleaned.fillna("", "text").select(
        "doc_id",
        "n_words",
        "n_removed",
        kept_sha256.alias("kept_sha256"),
        "duplicate_spans",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items contained in each document."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "leaked_items", "containment")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, with parity and round-trip checks."""
    encoded = encode(read_corpus(spark, data_dir, "documents"))
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to web archives, then read the archives back and list their records."""
    archive_dir = output_dir or create_scratch_folder(spark)
    archive_pages(read_corpus(spark, data_dir, "pages"), archive_dir)
    return list_archive(spark, archive_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score", "ambiguous"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from lexicon fitting."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(docs, fit_lexicon(docs, labels.where(~held_out)))
    return scored.withColumn("held_out", held_out).selectExpr(
        "doc_id",
        "held_out",
        "toxicity AS score",
        "int(is_toxic) AS predicted",
        "toxic_terms",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document hashes to ``fold`` out of ``of`` folds. False for a null id."""
    return expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}")
