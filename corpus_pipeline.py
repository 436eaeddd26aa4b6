"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, including any extra ones. Every stage accepts an
empty DataFrame and processes texts of any length without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from sondeline.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    secret_scan,
)
from sondeline.llm.queries import read_corpus_table
from sondeline.llm.starter.findings import generate_labelled_findings
from sondeline.llm.vocabulary import Tokenizer, common_words
from sondeline.session import build_session
from sondeline.workspace import create_scratch_folder

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the ``lang`` labels and drop documents with no confident match.

    A document is dropped if its text is null, has no letters, or its top language score is below
    ``MIN_LANGUAGE_SCORE`` (as in a tie). The filter ignores the document's own ``lang``, and
    duplicate rows get the same result. If no row has a ``lang``, only texts without letters are
    dropped.
    """
    models = language_id.train_language_models(docs, Tokenizer.load().pieces)
    if not models.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = language_id.identify_language(_wrap_rows(docs), models)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates.

    Rows that share an id are deduplicated to one. Rows with no id or no words are not clustered.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table, keeping null and empty texts."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_benchmark_items(_wrap_rows(docs), benchmark_df)
    return flagged_df.filter("NOT contaminated").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for affected rows. Other rows are unchanged."""
    forest = secret_scan.train_secret_forest(
        generate_labelled_findings(spark), common_words()
    )
    scanned_df = secret_scan.scan_secrets(
        _wrap_rows(docs), forest, path="document.source"
    )
    n_chars = expr("IF(size(secrets) > 0, length(redacted), document.n_chars)")
    document = (
        col("document").withField("text", col("redacted")).withField("n_chars", n_chars)
    )
    return scanned_df.select(document.alias("document")).select("document.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to each row's sequences. Null text counts as one token."""
    return packing.pack(docs, Tokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared scratch folder."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the batches")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
