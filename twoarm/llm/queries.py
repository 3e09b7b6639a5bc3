"""Run each operator with production settings on a directory of ``<table>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, sha2, when

from twoarm.frames import create_local_df
from twoarm.llm.bpe import compile_codec, encode_and_decode_documents
from twoarm.llm.language_id import fit_language_model, identify_languages
from twoarm.llm.lexical_search import LexicalIndex
from twoarm.llm.lm_scoring import cross_entropy_difference
from twoarm.llm.manifest import (
    DOCUMENT_FIELDS,
    build_manifest,
    compute_root_from_proof,
    serialize_proof,
    row_digest,
)
from twoarm.llm.mixing import assign_cyclic_weights, plan_mix
from twoarm.llm.near_duplicates import cluster_near_duplicates
from twoarm.llm.neighbours import NeighbourGraph
from twoarm.llm.packing import tokenize_and_split, pack_pieces
from twoarm.llm.quality import QualityRules, assess_quality, fit_line_model
from twoarm.llm.toxicity import fit_lexicon, score_toxicity
from twoarm.llm.url_filter import (
    classify_urls,
    build_domain_blocklist,
    build_folder_blocklist,
)
from twoarm.operators.skew import look_up
from twoarm.sources.filesystem import literal_path

# (host, path, verdict) rules that take precedence over the blocklist.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_ID_DIVISOR = 20
TAMPERING_DIVISOR = 7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_split(documents, path, by_words=True)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a blocklist of spam domains and folders."""
    pages = read_table(spark, sf_dir, "pages")
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(
        pages, rules, build_domain_blocklist(pages).union(build_folder_blocklist(pages))
    )


def target_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, with high-quality ones as the target corpus."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    positives = (
        read_table(spark, sf_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", "quality")
    )
    labelled = look_up(documents, positives.distinct(), "doc_id", by="text", how="left")
    return cross_entropy_difference(labelled, col("quality") == 1)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the holdout set from training."""
    documents = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE))


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences, replacing each piece's token ids with a checksum."""
    pieces = build_token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, excluding the holdout set from training."""
    documents = read_table(spark, sf_dir, "documents")
    lexicon = fit_lexicon(
        documents, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    scored = score_toxicity(documents, lexicon)
    terms = array_join("terms", ", ").alias("terms")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", terms
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_DIVISOR == 0)
    return NeighbourGraph.build(embeddings, max_results=20).search_to_recall(queries)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assess each document's quality using the base rules and its content ratio."""
    documents = read_table(spark, sf_dir, "documents")
    model = fit_line_model(
        documents, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return assess_quality(documents, QualityRules(model)).drop("is_content")


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify each document's Merkle inclusion proof against the corpus root.

    About one in seven documents is checked with ``n_chars`` incremented by one, to show that
    tampered documents fail verification.
    """
    is_tampered = crc32(col("doc_id").cast("string")) % TAMPERING_DIVISOR == 0
    overrides = {"n_chars": col("n_chars").cast("decimal(20, 0)") + 1}
    tampered = when(
        is_tampered, row_digest(*(overrides.get(f, f) for f in DOCUMENT_FIELDS))
    )
    manifest = build_manifest(
        read_table(spark, sf_dir, "documents"), carry={"tampered": tampered}
    )
    return manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2(serialize_proof(col("proof")), 256).alias("proof_sha256"),
        compute_root_from_proof(coalesce("tampered", "leaf"), col("proof")).alias(
            "folded_root"
        ),
    ).selectExpr("*", "folded_root = root AS verified")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrieve the top 10 documents for each benchmark item, ranked by BM25."""
    index = LexicalIndex.build(read_table(spark, sf_dir, "documents"))
    return index.search(read_table(spark, sf_dir, "benchmark"), results=10)


def token_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    documents = read_table(spark, sf_dir, "documents")
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER_FILE
    )
    return encode_and_decode_documents(
        documents, compile_codec(documents, path)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
