"""Incremental exact deduplication against a persistent index of all previously seen documents."""

import json
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    percentile_approx,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from docketry.functions.values import literal
from docketry.llm.frames import replicate_documents, doc_id, row_key, text_or_empty
from docketry.operators.joins import salted_join
from docketry.scratch import materialize
from docketry.sources.filesystem import Location

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the SHA-256 of `text` with whitespace runs collapsed to one space. Null is treated as empty."""
    return unhex(
        sha2(regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    ).alias("digest")


def _split_by_id_range(df: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split rows into ascending doc_id ranges with roughly equal row counts. Null ids go in the last range."""
    if num_ranges <= 1:
        return [df]
    bounds = (
        df.agg(
            percentile_approx("doc_id", [n / num_ranges for n in range(1, num_ranges)])
        ).first()[0]
        or []
    )
    above_bound_flags = (
        when(col("doc_id") <= bound, 0).otherwise(1) for bound in bounds
    )
    range_index = sum(above_bound_flags, lit(0))
    return [df.filter(range_index == n) for n in range(len(bounds) + 1)]


class DigestIndex:
    """Persistent index mapping the digest of every text seen so far to the id of the retained document.

    The index is a Parquet table in `folder`, bucketed and sorted by digest, so joins never shuffle it. It is
    append-only and supports one writer at a time. Later sessions can reopen the same directory. `buckets` applies
    only when the index is created and defaults to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        root = Location(spark, folder)
        layout_file = root / "layout.json"
        if not layout_file.exists():
            layout_file.create_text(
                json.dumps(
                    {
                        "buckets": buckets
                        or int(spark.conf.get("spark.sql.shuffle.partitions"))
                    }
                )
            )
        self.buckets = json.loads(layout_file.read_text())["buckets"]
        self.table = f"digest_index_{sha256(root.uri.encode()).hexdigest()[:24]}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {literal((root / "digests").make_folder().uri)}"""
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return digests_df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs_df: DataFrame, num_batches: int = 1) -> DataFrame:
        """Append new digests from `docs_df` to the index and flag each row as kept or dropped.

        Returns doc_id, keep_id, group_size (input rows with that digest), kept, digest and row_key. A document kept
        by an earlier call takes precedence; otherwise the smallest doc_id is kept, with nulls last. Null and empty
        texts are equal. Rows with the same id and text get the same keep_id, and `new_documents` returns only one
        of them. The call is idempotent, so it is safe to retry after a crash.
        Rows are processed in `num_batches` ascending doc_id ranges, each joined against the index as updated by the
        previous batches. The result does not depend on the number of batches.
        """
        digests_df = materialize(
            docs_df.select(doc_id(), row_key(), text_digest()), "digests"
        )
        first_doc = F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias("first")
        groups_df = materialize(
            digests_df.groupBy("digest").agg(first_doc, count("*").alias("group_size")),
            "groups",
        )
        for batch_df in _split_by_id_range(digests_df, num_batches):
            self.unseen(
                batch_df.groupBy("digest").agg(F.min("doc_id"))
            ).write.insertInto(self.table)

        canonical_df = groups_df.join(self.entries().hint("merge"), "digest")
        # Keep the first document in each group, unless an earlier call already kept one with a larger id.
        is_kept = expr(
            "doc_id <=> keep_id AND (row_key = first.row_key OR NOT keep_id <=> first.doc_id)"
        )
        joined_df = salted_join(digests_df, canonical_df, ["digest"], "inner")
        return joined_df.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "row_key",
        )

    def new_documents(self, docs_df: DataFrame, num_batches: int = 1) -> DataFrame:
        """Add `docs_df` to the index and return the deduplicated rows with all their columns."""
        return replicate_documents(
            docs_df, self.add(docs_df, num_batches), col("kept").cast("int")
        )

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new directory with one sorted file per bucket, leaving the original unchanged.

        This merges the per-bucket files that accumulate with each `add`.
        """
        Location(self.spark, folder).require_new()
        new_index = DigestIndex(self.spark, folder, buckets or self.buckets)
        # Partition by bucket id: Spark would drop a repartition by digest as redundant, then still scan file by file.
        bucket_id = pmod(F.hash("digest"), new_index.buckets)
        self.entries().repartitionById(new_index.buckets, bucket_id).write.insertInto(
            new_index.table
        )
        return new_index
