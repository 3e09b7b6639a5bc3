"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last return document rows unmodified. Every stage processes long texts without
truncation, returns empty output for empty input, and tolerates extra columns with any name.
"""

from pyspark.sql import DataFrame, SparkSession

from twoarm.llm.language_id import fit_language_model, filter_by_language
from twoarm.llm.mixing import assign_cyclic_weights, mix_sources
from twoarm.llm.near_duplicates import drop_near_duplicates
from twoarm.llm.packing import pack_pieces
from twoarm.llm.quality import QualityRules, fit_line_model, filter_by_quality
from twoarm.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    is_held_out,
    read_table,
    build_token_pieces,
)
from twoarm.scratch import scratch_folder
from twoarm.sources.filesystem import literal_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column.

    Null texts and texts with no letters are dropped. If no row has a language label, all rows are
    dropped. Ties are broken by language name, and duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the length, repetition and content ratio filters.

    The line model is trained on the ``labels`` table, or uses its defaults if there are no labels.
    Null and empty texts are dropped, a line with a tied score is classified as content, and
    duplicate rows are kept or dropped together.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality(docs, QualityRules(fit_line_model(docs, labels)))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of near-duplicates.

    Null and empty texts are treated as duplicates of each other. Rows with a null ID are dropped,
    and only one row is kept per ID.
    """
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words.

    Upsampled rows keep their original ID. Null and empty texts count as zero words, and identical
    rows are sampled together.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence.

    Duplicate rows are packed too. A null or empty text yields only the end token, null IDs are
    preserved, and ties between placements are broken by tightest fit. Other columns are dropped.
    """
    return pack_pieces(build_token_pieces(docs))


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(
            literal_path(f"{scratch_dir}/{name}")
        )
    return docs
