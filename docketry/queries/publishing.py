"""Read, audit, compact and publish the files of processed datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docketry.operators import audits
from docketry.plans import maintenance, publish
from docketry.plans.rightsize import rightsize
from docketry.queries.ingest import create_dry_run_bucket
from docketry.scratch import new_scratch_path
from docketry.sources.catalog import read_table
from docketry.sources.data_files import read_footers
from docketry.sources.tree import unpack_files

_DATA_FILES_SQL = r"SELECT * FROM dataset_files WHERE regexp_full_match(file_path, '[^/]*/[^/]*\.parquet')"


def publish_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy all data files to an empty bucket and return one row per copied file."""
    return publish.publish(
        read_table(spark, tables_dir, "dataset_files"), create_dry_run_bucket(spark)
    )


PUBLISH_DATASET_SQL = f"""
SELECT file_path, 's3://records.example/processed/' || file_path AS target_uri,
       octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256_hex
FROM ({_DATA_FILES_SQL})
"""


def republish_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the dataset versions in the bucket listing and return the action taken for each object key."""
    files, listing = (
        read_table(spark, tables_dir, name)
        for name in ("dataset_files", "bucket_objects")
    )
    bucket = create_dry_run_bucket(spark)
    unpack_files(
        listing.selectExpr("object_key AS file_path", "X'' AS file_bytes"), bucket.mount
    )
    changes = publish.republish(
        files, bucket, keep_in=new_scratch_path(spark, "replaced")
    )
    untouched = listing.join(changes, "object_key", "left_anti").withColumn(
        "action", lit("untouched")
    )
    return changes.unionByName(untouched.drop("uploaded_at"))


def publish_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume an interrupted upload from the bucket listing and return one row per data file."""
    files, listing = (
        read_table(spark, tables_dir, name)
        for name in ("dataset_files", "bucket_objects")
    )
    return publish.resume_publish(files, create_dry_run_bucket(spark), listing)


PUBLISH_RESUME_SQL = f"""
SELECT 'processed/' || file_path AS object_key,
       CASE WHEN listed.object_key IS NULL THEN 'uploaded'
            WHEN size_bytes = octet_length(file_bytes) AND md5_hex = md5(file_bytes) THEN 'skipped'
            ELSE 'replaced' END AS action,
       if(action = 'skipped', 0, octet_length(file_bytes)) AS bytes_copied
FROM ({_DATA_FILES_SQL}) LEFT JOIN bucket_objects AS listed ON listed.object_key = 'processed/' || file_path
"""


def publish_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether the bucket is in sync with each dataset."""
    files, listing = (
        read_table(spark, tables_dir, name)
        for name in ("dataset_files", "bucket_objects")
    )
    return audits.audit_published_files(files, listing, "processed/")


PUBLISH_AUDIT_SQL = rf"""
WITH listed AS (
    SELECT object_key[11:] AS file_path, size_bytes, md5_hex FROM bucket_objects
    WHERE regexp_full_match(object_key, 'processed/[^/]*/[^/]*\.parquet')
), paired AS (
    SELECT split_part(file_path, '/', 1) AS folder,
           CASE WHEN size_bytes IS NULL THEN 'missing'
                WHEN file_bytes IS NULL THEN 'left_over'
                WHEN size_bytes != octet_length(file_bytes) OR md5_hex != md5(file_bytes) THEN 'differing'
                WHEN md5_hex IS NULL THEN 'unverified' ELSE 'identical' END AS state
    FROM ({_DATA_FILES_SQL}) FULL JOIN listed USING (file_path)
)
SELECT folder, count(*) FILTER (state = 'missing') AS missing,
       count(*) FILTER (state = 'left_over') AS left_over, count(*) FILTER (state = 'differing') AS differing,
       count(*) FILTER (state = 'unverified') AS unverified,
       count(*) FILTER (state = 'identical') AS identical, bool_and(state = 'identical') AS in_sync
FROM paired GROUP BY folder
"""


def check_published_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List and count the contents of each dataset folder."""
    return publish.check_published(read_table(spark, tables_dir, "dataset_files")).drop(
        "fullest_file"
    )


def read_dataset_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all readable data files using the record schema."""
    return maintenance.load_data_files(read_table(spark, tables_dir, "dataset_files"))


def dataset_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how each data file's columns differ from the record schema."""
    return audits.schema_drift(
        read_footers(read_table(spark, tables_dir, "dataset_files"))
    )


def dataset_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the files and row groups in each dataset to show when compaction is needed."""
    return audits.summarize_dataset_layout(
        read_footers(read_table(spark, tables_dir, "dataset_files"))
    )


def compact_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact each folder's data files into a single file and return counts per folder."""
    files = read_table(spark, tables_dir, "dataset_files")
    return maintenance.compact_datasets(
        files, new_scratch_path(spark, "compacted"), single_file=True
    )


def rightsize_dataset(
    spark: SparkSession, tables_dir: str, target_bytes: int = 128 << 10
) -> DataFrame:
    """Resize the stored and exported datasets to a target file size in place and return counts per folder.

    An exported file overwrites a stored file with the same path.
    """
    root = new_scratch_path(spark, "datasets")
    for table_name in ("dataset_files", "export_files"):
        unpack_files(read_table(spark, tables_dir, table_name), root)
    return rightsize(spark, root, target_bytes=target_bytes)
