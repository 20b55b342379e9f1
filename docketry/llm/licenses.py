"""Detect each file's licence from its own header or the nearest licence file in its directory hierarchy."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    nullif,
    sort_array,
    struct,
)

from docketry.llm.frames import doc_id, text_or_empty
from docketry.llm.license_index import Match, TemplateIndex
from docketry.llm.license_templates import EXTENSIONS, TEMPLATES, VARIANTS
from docketry.operators.joins import Lookup
from docketry.scratch import materialize

# SPDX value for a licence that is present but could not be identified.
UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_NAME = r"(?i)(\A|/)((un)?licen[cs]e|copying|copyright)([-_][^/]*|\.(txt|md|rst|lesser|lib))?\z"
MIN_SIMILARITY = 0.55

_SEGMENTS = "filter(split(path, '/'), segment -> segment NOT IN ('', '.'))"


def _make_matcher_udf(match_fn: Callable[..., Match | None]) -> Callable[..., Column]:
    """Wrap a TemplateIndex method in an Arrow UDF. The index is shipped to the tasks to avoid shuffling text."""

    @arrow_udf("license STRING, similarity DOUBLE, evidence DOUBLE")
    def match_batch(*columns: pa.Array) -> pa.Array:
        matches = [match_fn(*(value.as_py() for value in row)) for row in zip(*columns)]
        return pa.array(
            matches,
            pa.struct(zip(Match._fields, (pa.string(), pa.float64(), pa.float64()))),
        )

    return match_batch


def match_passages(
    passages: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Match each `text` to its best template with a TF-IDF cosine similarity of at least `min_similarity`.

    `passage` must be a unique key. A term's IDF decreases with the number of licences that use it. Returns passage,
    license, similarity and `evidence`, which also increases with template length. Ties go to the smaller identifier.
    """
    match_udf = _make_matcher_udf(TemplateIndex(templates, min_similarity).match)
    matched = passages.select("passage", text_or_empty()).select(
        "passage", match_udf("text").alias("best")
    )
    return matched.select("passage", "best.*").dropna(subset="license")


def _find_nearest_licenses(files: DataFrame) -> Lookup:
    """Map each folder to the licences of its nearest ancestor (including itself) that has a licence file."""
    license_expr = array_join(sort_array(collect_set("own_license")), " AND ")
    declared = files.filter("is_license_file").groupBy(col("folder").alias("ancestor"))
    declared = declared.agg(
        coalesce(nullif(license_expr, lit("")), lit(UNRECOGNISED)).alias(
            "folder_license"
        ),
        min_by("path", struct(isnull("own_license"), "path")).alias(
            "folder_license_path"
        ),
    )
    ancestors = (
        files.select("folder")
        .dropna()
        .distinct()
        .selectExpr("folder", "explode(sequence(0, size(folder))) AS depth")
        .selectExpr("folder", "depth", "slice(folder, 1, depth) AS ancestor")
    )
    nearest = max_by(struct("folder_license", "folder_license_path"), "depth").alias(
        "nearest"
    )
    resolved = (
        Lookup(declared, ["ancestor"])
        .join(ancestors, "inner")
        .groupBy("folder")
        .agg(nearest)
    )
    return Lookup(resolved.select("folder", "nearest.*"), ["folder"])


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Resolve the licence of each (doc_id, path, text) row.

    Returns doc_id, path, own_license and its similarity, `license`, `license_path` (the declaring file) and
    `inherited`. A file's own licence is the match with the most evidence, so a full notice outranks an isolated "all
    rights reserved". A file without one inherits from the nearest folder with a licence file. Multiple licence files
    in a folder combine as "A AND B"; if none is recognised, the result is NOASSERTION, which also overrides ancestor
    licences. Null or empty text declares no licence, a null path inherits none, and `license` is null if none
    applies. Duplicate rows are preserved.
    """
    with_folders = files.select(
        doc_id(), col("path").cast("string"), text_or_empty()
    ).withColumns(
        {
            "folder": expr(
                f"slice({_SEGMENTS}, 1, greatest(size({_SEGMENTS}) - 1, 0))"
            ),
            "is_license_file": col("path").rlike(LICENSE_FILE_NAME).eqNullSafe(True),
        }
    )
    match_udf = _make_matcher_udf(
        TemplateIndex(templates, min_similarity, VARIANTS, EXTENSIONS).strongest
    )
    matched = with_folders.withColumn("own", match_udf("text", "is_license_file"))
    matched = matched.selectExpr(
        "*", "own.license AS own_license", "own.similarity"
    ).drop("text", "own")
    file_licenses = materialize(matched, "own-licenses")

    return (
        _find_nearest_licenses(file_licenses)
        .join(file_licenses)
        .selectExpr(
            "doc_id",
            "path",
            "own_license",
            "similarity",
            "coalesce(own_license, folder_license) AS license",
            "nvl2(own_license, path, folder_license_path) AS license_path",
            "own_license IS NULL AND folder_license IS NOT NULL AS inherited",
        )
    )
