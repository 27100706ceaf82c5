"""Build a training mix from raw documents: filter, clean, deduplicate, decontaminate and sample.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the columns of ``docs``. Each stage's output is materialized as Parquet, so losing
an executor only requires recomputing part of one stage. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.decontamination import find_contamination
from starmill.llm.frames import temp_column_name, materialize
from starmill.llm.jobs import read_table, training_mix
from starmill.llm.lines import remove_site_lines
from starmill.llm.quality import co_train, score_quality
from starmill.llm.simhash import drop_near_duplicates

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Give extra columns temporary names so that operator outputs cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in DOCUMENT_COLUMNS else temp_column_name()
            for name in docs.columns
        )
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null and empty texts.

    Duplicate rows are kept or dropped together. Documents scoring exactly 0.5 are kept.
    """
    aliased = _alias_extra_columns(docs)
    scored = score_quality(
        aliased, co_train(aliased, read_table(spark, sf_dir, "labels"))
    )
    return scored.filter("keep").select(*aliased.columns).toDF(*docs.columns)


def strip_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Null texts and texts without a source
    are unchanged.
    """
    aliased = _alias_extra_columns(docs)
    cleaned = remove_site_lines(aliased, host="source")
    with_lengths = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return with_lengths.select(*aliased.columns).toDF(*docs.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group.

    Null and empty texts form one group. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    aliased = _alias_extra_columns(docs)
    flagged = find_contamination(
        aliased, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return (
        flagged.filter("NOT contaminated").select(*aliased.columns).toDF(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target weights, returning one row per document and ``epoch``.

    Texts without words are dropped. A null language or source is treated as its own group.
    """
    return training_mix(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, using its ``labels`` and ``benchmark``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
