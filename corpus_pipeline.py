"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage except the last preserves the input columns.

    spark-submit corpus_pipeline.py <data_dir> <new folder for the token ids>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starloom.llm.corpus import read_corpus, store
from starloom.llm.decontamination import flag_contamination
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.line_dedup import delete_repeated_lines
from starloom.llm.tokenization import encode
from starloom.llm.toxicity import fit_lexicon, score_toxicity
from starloom.session import start_session


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labels. Null and empty texts are kept."""
    lexicon = fit_lexicon(docs, read_corpus(spark, data_dir, "labels"))
    return (
        score_toxicity(_wrap_input_rows(docs), lexicon)
        .where("NOT is_toxic")
        .select("document.*")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    deduped_df = delete_repeated_lines(_wrap_input_rows(docs)).where(
        r"n_deleted = 0 OR text RLIKE r'\S'"
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = expr("if(n_deleted = 0, document.n_chars, length(text))")
        document = document.withField("n_chars", n_chars)
    return deduped_df.select(document.alias("document")).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = flag_contamination(
        _wrap_input_rows(docs), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids (empty for empty text, null for null text)."""
    return encode(docs).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the full row in a struct so results cannot overwrite it."""
    return docs.selectExpr("doc_id", "text", "struct(*) AS document")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents, labels and benchmark, as Parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(start_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
