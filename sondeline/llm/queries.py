"""Named queries for the corpus operators. Each takes a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from sondeline.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    lm_scoring,
    packing,
    pii,
    secret_scan,
    warc,
)
from sondeline.llm.frames import broadcast_if_small
from sondeline.llm.pii_rules import RULE_KINDS
from sondeline.llm.starter.findings import generate_labelled_findings
from sondeline.llm.starter.pages import generate_labelled_pages
from sondeline.llm.starter.spans import generate_labelled_spans
from sondeline.llm.vocabulary import Tokenizer, common_words
from sondeline.workspace import create_scratch_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    model = html_extraction.train_content_model(generate_labelled_pages(spark))
    texts = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), model
    )
    return texts.select("page_id", "url", "text", "n_chars", "confidence")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count at a 0.8 five-word shingle Jaccard cutoff."""
    return jaccard_join.jaccard_classes(read_corpus_table(spark, data_dir, "documents"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates and secrets per document, and list the secrets as ``start:end``."""
    forest = secret_scan.train_secret_forest(
        generate_labelled_findings(spark), common_words()
    )
    return secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), forest
    ).select(
        "doc_id",
        col("n_candidates").cast("long"),
        size("secrets").cast("long").alias("n_secrets"),
        _format_structs(col("secrets"), "start", "end").alias("secrets"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to each document's training sequences."""
    return packing.pack(
        read_corpus_table(spark, data_dir, "documents"), Tokenizer.load()
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir).drop("payload", "url")
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the high-quality set by cross-entropy difference."""
    target_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    target_ids = broadcast_if_small(target_ids.distinct().withColumn("good", lit(True)))
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.join(target_ids, "doc_id", "left")
    return lm_scoring.cross_entropy_difference(docs, col("good"), Tokenizer.load())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII as ``kind:start:end``, with counts and a hash of rule matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tagged_docs = pii.find_personal_data(
        docs, pii.train_tagger(generate_labelled_spans(docs))
    )
    rule_spans = expr("filter(spans, span -> span.by_rule)")
    span_fields = ("kind", "start", "end")
    count_sql = "bigint(size(filter(spans, span -> span.by_rule AND span.kind = '{0}'))) AS n_{0}"
    return tagged_docs.select(
        "doc_id",
        *(expr(count_sql.format(kind)) for kind in RULE_KINDS),
        sha2(_format_structs(rule_spans, *span_fields), 256).alias("base_sha256"),
        _format_structs(col("spans"), *span_fields).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, listing matches as ``item:distance:start:end``."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_items(docs, items).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_matches"),
        _format_structs(col("matches"), "item_id", "distance", "start", "end").alias(
            "matches"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on a 75% split of the documents."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    models = language_id.train_language_models(
        docs.filter("NOT held_out"), Tokenizer.load().pieces
    )
    predictions = language_id.identify_language(docs, models)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and edge count at a 0.9 cosine similarity cutoff."""
    return embedding_dedup.embedding_components(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as text, with colons between fields and commas between entries."""
    entries = transform(
        structs, lambda entry: concat_ws(":", *(entry[f] for f in fields))
    )
    return array_join(entries, ",")
