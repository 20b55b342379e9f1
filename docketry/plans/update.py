"""Update a stored table from JSON files. Each job makes a single commit and rewrites only the affected data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from docketry.functions.paths import in_top_level_dirs
from docketry.functions.values import (
    has_valid_application_number,
    application_number_key,
)
from docketry.operators.dedup import (
    YEAR_AND_NUMBER,
    first_file_per_number,
    first_row_per_key,
)
from docketry.operators.documents import extract_valid_records
from docketry.operators.joins import Lookup
from docketry.reporting import log
from docketry.schema import DEFAULT_YEAR, STORED_FIELDS
from docketry.scratch import cached, materialize
from docketry.sources.table import VersionedTable, collect_distinct_files


def reload_year(
    table: VersionedTable, files: DataFrame, year: str = DEFAULT_YEAR
) -> None:
    """Overwrite a year's partition with the records from its valid files. Leave it unchanged if there are none."""
    records = extract_valid_records(files.filter(in_top_level_dirs([year])))
    if not table.overwrite_partitions(records.selectExpr(*STORED_FIELDS)):
        log.warning("%s has no kept file, so nothing is replaced", year)


def append_new(table: VersionedTable, files: DataFrame) -> DataFrame:
    """Append the first record for each (year, application number) key not already in the table.

    Returns the appended rows with their file_path. Only the keys for the incoming years are read from the table.
    """
    with cached(
        extract_valid_records(files).selectExpr(*STORED_FIELDS, "file_path")
    ) as incoming:
        counts_by_year = dict(incoming.groupBy("data_year").count().collect())
        existing_keys = (
            table.read(counts_by_year)
            .select("data_year", application_number_key().alias("application_number"))
            .distinct()
        )
        new_records = first_file_per_number(incoming).join(
            existing_keys, YEAR_AND_NUMBER, "left_anti"
        )
        appended = table.write(
            new_records.selectExpr(*incoming.columns), notes=["file_path"]
        )
    appended_count = appended.count()
    log.info(
        "appended %d records, skipped %d",
        appended_count,
        sum(counts_by_year.values()) - appended_count,
    )
    return appended


def upsert(
    table: VersionedTable, files: DataFrame, quarantine: VersionedTable
) -> DataFrame:
    """Upsert the record from the latest file for each application number, replacing all matching rows.

    Records with an invalid application number overwrite the `quarantine` table. Returns the updated table,
    with a merge_action of replaced, inserted or untouched on each row.
    """
    key_cols = ["application_number"]
    with cached(
        extract_valid_records(files).selectExpr(
            *STORED_FIELDS, "file_path", "modified_at"
        )
    ) as incoming:
        quarantine.write(
            incoming.filter(~has_valid_application_number()),
            replacing=quarantine.folders,
        )
        valid_records = incoming.filter(has_valid_application_number())
        incoming_keys = Lookup(valid_records.select(*key_cols).distinct(), key_cols)
        outdated = materialize(
            incoming_keys.join(table.locate(*key_cols), "left_semi").distinct(),
            "outdated",
        )
        matched_keys = Lookup(
            outdated.select(
                *key_cols, lit("replaced").alias("merge_action")
            ).distinct(),
            key_cols,
        )
        upserts = matched_keys.join(
            first_row_per_key(
                valid_records, key_cols, [desc("modified_at"), "file_path"]
            )
        )
        upserts = upserts.select(*STORED_FIELDS, "merge_action").fillna(
            {"merge_action": "inserted"}
        )

        # Rewrite only the files that contain replaced rows.
        files_to_rewrite = collect_distinct_files(outdated)
        affected, unaffected = (
            df.withColumn("merge_action", lit("untouched"))
            for df in table.split(files_to_rewrite)
        )
        merged = incoming_keys.join(affected, "left_anti").unionByName(
            upserts, allowMissingColumns=True
        )
        written = table.write(merged, notes=["merge_action"], dropping=files_to_rewrite)
    return unaffected.unionByName(written, allowMissingColumns=True)
