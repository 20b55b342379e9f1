"""Queries that run each operator with production settings on a full table from the tables directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, lower, lpad, when

from docketry.llm.exact_dedup import DigestIndex
from docketry.llm.language_id import train_language_identifier
from docketry.llm.language_model import train_language_model
from docketry.llm.mixing import plan_mix
from docketry.llm.neighbours import NeighbourIndex
from docketry.llm.piece_vocabulary import PieceVocabulary
from docketry.llm.pieces import sample_segmentations
from docketry.llm.quality import train_quality_model
from docketry.llm.repeats import remove_repeats
from docketry.llm.simhash import group_near_duplicates
from docketry.scratch import new_scratch_path
from docketry.sources.catalog import get_table_path
from docketry.sources.filesystem import Location
from docketry.sources.frames import ensure_min_partitions

# Training mix: all languages except English have weight 1. Low-quality text in any language is a separate domain.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 3.0, LOW_QUALITY: 0.2}

# Number of batches used to load a corpus into its digest index. Each is deduplicated against the earlier batches.
INDEX_BATCHES = 2


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Location(spark, get_table_path(tables_dir, name)).pattern)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, tables_dir, "documents"))


def _is_held_out(fold_count: int, fold: int) -> Column:
    """Flag rows in the fold held out from training. Folds are assigned by a checksum of doc_id."""
    return (
        (crc32(col("doc_id").cast("string")) % fold_count)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and its connected component's minimum id (Hamming radius 3)."""
    groups = group_near_duplicates(
        read_documents(spark, tables_dir), shingle_words=3, radius=3
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with a third of the labels held out from training."""
    docs = read_documents(spark, tables_dir)
    held_out = _is_held_out(3, 1)
    model = train_quality_model(
        docs, read_corpus_table(spark, tables_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out, "score", expr("int(score >= 0.5) AS predicted")
    )


def plan_training_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Plan a DOMAIN_WEIGHTS mix with as many tokens as `docs`. Domains are learned from the labelled documents."""
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled_docs = docs.select("doc_id", "lang").join(quality, "doc_id")
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    return plan_mix(
        docs,
        labelled_docs.withColumn("domain", domain),
        DOMAIN_WEIGHTS,
        other_weight=1.0,
    )


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's domain posteriors, fitted sampling rate and number of copies in the training mix."""
    docs, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return plan_training_mix(docs, labels).drop("row_key")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours, excluding self-matches, of each vector whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and recurrent models, trained with a seventh held out."""
    docs = read_documents(spark, tables_dir)
    held_out = _is_held_out(7, 2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify each document's primary language and language spans, with a quarter held out from training."""
    docs = read_documents(spark, tables_dir)
    held_out = _is_held_out(4, 2)
    identifier = train_language_identifier(docs.filter(~held_out))
    return identifier.identify(docs).select(
        "doc_id", held_out, "lang_pred", "score", "spans"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the documents into a new digest index in batches and map each to the canonical document for its text."""
    index = DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    dedup_results = index.add(read_documents(spark, tables_dir), INDEX_BATCHES)
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept, text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW same_text AS (PARTITION BY text_sha256)
"""


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document, with their scores and a round-trip check."""
    return sample_segmentations(
        read_documents(spark, tables_dir), PieceVocabulary.load()
    )


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document removal counts and a digest of the remainder."""
    return remove_repeats(read_documents(spark, tables_dir), min_length=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
