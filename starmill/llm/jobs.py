"""Jobs that run the corpus operators with production settings on tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.decontamination import find_contamination
from starmill.llm.extraction import extract_main_text
from starmill.llm.frames import utf8
from starmill.llm.lines import remove_site_lines
from starmill.llm.mixing import Level, mix_to_weights
from starmill.llm.quality import co_train, score_quality
from starmill.llm.search import quantize, top_k
from starmill.llm.simhash import near_duplicate_groups
from starmill.llm.substrings import remove_repeated_windows
from starmill.llm.suffix_dedup import remove_repeated_bytes
from starmill.llm.words import word_count
from starmill.session import configure

# Training mix configuration. Unlisted sources default to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8", "src9"),
}
MIX_LEVELS = (
    Level("domain", {"web": 0.45, "news": 0.25, "books": 0.3}),
    Level("lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, default=0.02),
    Level("source"),
)
MIX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read ``<data_dir>/<name>.parquet``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages from each document and hash the remaining words."""
    deduped = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r]\s*| \s+", " "
    )
    text_hash = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", text_hash)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier from the labelled documents and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = co_train(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select("doc_id", "quality_score", "keep")


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-5 search over all embeddings, using every 50th embedding as a query."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings from each document and hash the remaining bytes."""
    num_bytes = F.length(utf8("text")).cast("long")
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from each document."""
    deduped = remove_site_lines(read_table(spark, data_dir, "documents"), host="source")
    return deduped.select("doc_id", "source", "text", "n_lines", "n_dropped")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by transitively linking SimHash fingerprints within Hamming distance 2."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=3, distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_mix(docs: DataFrame) -> DataFrame:
    """Resample ``docs`` to ``MIX_LEVELS``, targeting the input word count in at most two epochs."""
    domain = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    annotated_docs = docs.withColumns(
        {"domain": domain, "n_tokens": word_count("text")}
    )
    return mix_to_weights(annotated_docs, MIX_LEVELS, max_epochs=MIX_EPOCHS)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents in a training mix weighted by domain, language and source."""
    mixed = training_mix(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "tokens_taken"
    )
