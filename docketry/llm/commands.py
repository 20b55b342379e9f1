"""CLI commands for `python -m docketry.llm`. Inputs are Parquet files or directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docketry.errors import JobError, MissingInput
from docketry.llm import (
    language_id,
    language_model,
    licenses,
    mixing,
    pieces,
    quality,
    repeats,
    simhash,
)
from docketry.llm.exact_dedup import DigestIndex
from docketry.llm.neighbours import NeighbourIndex
from docketry.llm.piece_vocabulary import PieceVocabulary
from docketry.llm.storage import load_model, save_model
from docketry.sources.filesystem import Location
from docketry.sources.frames import ensure_min_partitions


def _read_table(spark: SparkSession, address: str) -> DataFrame:
    location = Location(spark, address)
    if not location.exists():
        raise MissingInput(f"{address} does not exist")
    return spark.read.parquet(location.pattern)


def _read_documents(spark: SparkSession, address: str) -> DataFrame:
    return ensure_min_partitions(_read_table(spark, address))


def _weights(weight_specs: Sequence[str]) -> dict[str, float]:
    try:
        return {
            domain: float(weight)
            for domain, weight in (spec.rsplit("=", 1) for spec in weight_specs)
        }
    except ValueError:
        raise JobError("give each weight as DOMAIN=NUMBER") from None


def train_languages(spark: SparkSession, docs: str, model: str) -> None:
    """Train a language identifier on the text and lang columns and save it to a new directory."""
    Location(spark, model).require_new()
    save_model(
        spark,
        language_id.train_language_identifier(_read_documents(spark, docs)),
        model,
    )


def identify_languages(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Detect each document's primary language and its language spans."""
    return load_model(spark, language_id.LanguageIdentifier, model).identify(
        _read_documents(spark, docs)
    )


def train_quality(spark: SparkSession, docs: str, labels: str, model: str) -> None:
    """Train a quality classifier from a table of doc_id and quality (0 or 1) and save it to a new directory."""
    Location(spark, model).require_new()
    save_model(
        spark,
        quality.train_quality_model(
            _read_documents(spark, docs), _read_table(spark, labels)
        ),
        model,
    )


def score_quality(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    return load_model(spark, quality.QualityModel, model).score(
        _read_documents(spark, docs)
    )


def train_language_model(
    spark: SparkSession, docs: str, model: str, hidden_size: int = 16, epochs: int = 1
) -> None:
    """Train a recurrent language model on all tokens and save it to a new directory."""
    Location(spark, model).require_new()
    save_model(
        spark,
        language_model.train_language_model(
            _read_documents(spark, docs), hidden_size, epochs=epochs
        ),
        model,
    )


def score_likelihood(spark: SparkSession, docs: str, model: str) -> DataFrame:
    """Compute each document's log10 probability under a saved language model."""
    return load_model(spark, language_model.LanguageModel, model).score(
        _read_documents(spark, docs)
    )


def drop_copies(
    spark: SparkSession, docs: str, index: str, buckets: int = 0
) -> DataFrame:
    """Deduplicate documents against a digest index and add the new digests. Creates the index if it is missing."""
    return DigestIndex(spark, index, buckets).new_documents(_read_table(spark, docs))


def compact_digests(
    spark: SparkSession, index: str, new_index: str, buckets: int = 0
) -> None:
    """Compact a digest index into a new directory with one sorted file per bucket. --buckets sets the bucket count."""
    Location(spark, index).require_folder()
    DigestIndex(spark, index).compacted(new_index, buckets)


def drop_near_copies(
    spark: SparkSession, docs: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Remove near-duplicates, keeping one document per connected component of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(
        _read_documents(spark, docs), shingle_words, radius
    )


def remove_repeats(spark: SparkSession, docs: str, min_length: int = 100) -> DataFrame:
    """Remove substrings of at least --min-length bytes that also occur earlier in the corpus."""
    return repeats.remove_repeats(_read_documents(spark, docs), min_length)


def scan_licenses(spark: SparkSession, files: str) -> DataFrame:
    """Detect the declared or inherited license of each file in a table of doc_id, path and text."""
    return licenses.scan_licenses(_read_documents(spark, files))


def mix(
    spark: SparkSession,
    docs: str,
    labelled: str,
    weights: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Downsample and upsample documents to match --weights DOMAIN=NUMBER (equal weights by default).

    Domains are learned from a table of doc_id and domain. If any weights are given, unlisted domains get weight 0.
    """
    docs_df = _read_table(spark, docs)
    plan = mixing.plan_mix(
        docs_df,
        _read_table(spark, labelled),
        _weights(weights),
        other_weight=float(not weights),
        seed=seed,
    )
    return mixing.apply_mix(docs_df, plan)


def index_vectors(spark: SparkSession, vectors: str, index: str) -> None:
    """Build a nearest-neighbour index from a table of vec_id and embedding and save it to a new directory."""
    Location(spark, index).require_new()
    save_model(spark, NeighbourIndex.build(_read_table(spark, vectors)), index)


def find_neighbours(
    spark: SparkSession, queries: str, index: str, count: int = 10
) -> DataFrame:
    """Search the index for the nearest neighbours of each query vector."""
    return load_model(spark, NeighbourIndex, index).search(
        _read_table(spark, queries), count
    )


def encode(
    spark: SparkSession,
    docs: str,
    model_file: str | None = None,
    samples: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each text."""
    return pieces.sample_segmentations(
        _read_documents(spark, docs),
        PieceVocabulary.load(model_file),
        samples,
        seed=seed,
    )


def decode(
    spark: SparkSession, encoded: str, model_file: str | None = None
) -> DataFrame:
    """Replace the piece_ids column with the decoded text."""
    text = pieces.decode_pieces("piece_ids", PieceVocabulary.load(model_file))
    return _read_table(spark, encoded).withColumn("text", text).drop("piece_ids")
