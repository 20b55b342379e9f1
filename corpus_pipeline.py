"""Pipeline that turns raw documents into tokenised training data.

Each stage takes (spark, docs, sf_dir). All stages except the last return rows of `docs` with the columns unchanged,
regardless of their names. Every stage returns an empty DataFrame for empty input.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from docketry.llm.exact_dedup import DigestIndex
from docketry.llm.language_id import train_language_identifier
from docketry.llm.mixing import apply_mix
from docketry.llm.piece_vocabulary import PieceVocabulary
from docketry.llm.pieces import sample_segmentations
from docketry.llm.queries import INDEX_BATCHES, plan_training_mix, read_corpus_table
from docketry.llm.simhash import drop_near_duplicates
from docketry.reporting import log
from docketry.scratch import new_scratch_path, temporary_scratch
from docketry.sources.filesystem import Location
from docketry.sources.frames import ensure_min_partitions


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on `lang` and drop documents that aren't mostly in one known language.

    Texts that are null or contain no letters are dropped. A null `lang` does not exclude a row, unless there are no
    labelled rows to train on.
    """
    docs = ensure_min_partitions(docs)
    return train_language_identifier(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Ignores whitespace and treats null as empty."""
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).new_documents(
        docs, INDEX_BATCHES
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster of SimHash fingerprints."""
    return drop_near_duplicates(ensure_min_partitions(docs), shingle_words=3, radius=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample domains above their target weight and upsample those below it by repeating documents."""
    return apply_mix(
        docs, plan_training_mix(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two segmentations per row and check whether each decodes back to the original text."""
    return sample_segmentations(ensure_min_partitions(docs), PieceVocabulary.load())


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_to_target_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, checkpointing each result as Parquet under `output`.

    `output` defaults to a new scratch directory on shared storage. A stage is complete once the marker file
    `<stage>.done` points to its table. A rerun with the same `output` resumes after the last completed stage, so use
    one directory per corpus. A stage's temporary tables are deleted when it ends.
    """
    root = Location(spark, output or new_scratch_path(spark, "pipeline"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        done_marker = root / f"{name}.done"
        if not done_marker.exists():
            table_name = f"{name}-{uuid4().hex[:12]}"
            with temporary_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet((root / table_name).address)
            done_marker.create_text(table_name)
            log.info("finished the stage %s in %s", name, root / table_name)
        docs = spark.read.parquet((root / done_marker.read_text()).pattern)
    return docs
