"""Commands to inspect, compact and publish the data files of finished datasets."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from docketry.errors import MissingInput
from docketry.operators import audits
from docketry.plans import maintenance
from docketry.plans import publish as publishing
from docketry.plans import rightsize as rightsizing
from docketry.reporting import log
from docketry.sources.bucket import Bucket
from docketry.sources.data_files import read_first_rows, read_footers
from docketry.sources.inputs import (
    resolve_dataset_folders,
    open_dataset_files,
    open_table,
)
from docketry.sources.parts import TARGET_FILE_BYTES


def publish(
    spark: SparkSession,
    folder: str,
    bucket: str,
    prefix: str = "",
    mount: str | None = None,
    resume: bool = False,
    listing: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Copy a dataset directory, or each dataset in a directory, to a bucket under the dataset's name.

    If the bucket holds a different version of a dataset, the upload is rejected unless --replace is set to overwrite
    it. With --resume, or a --listing of the bucket's objects, files that are already uploaded are skipped.
    """
    files_df = open_dataset_files(spark, folder)
    target = Bucket(bucket, prefix, mount)
    if files_df.isEmpty():
        log.warning("%s has no data files", folder)
    if replace:
        return publishing.republish(files_df, target)
    if listing:
        return publishing.resume_publish(files_df, target, open_table(spark, listing))
    if resume:
        publishing.warn_about_orphaned_files(files_df, target)
        return publishing.resume_publish(files_df, target)
    return publishing.publish(files_df, target)


def check(
    spark: SparkSession, address: str, footers_only: bool = False
) -> DataFrame | None:
    """Check that published datasets can be listed and loaded; show their schemas and first rows.

    --footers-only is faster, but doesn't detect corrupt data pages.
    """
    try:
        files_df = open_dataset_files(spark, address)
    except (MissingInput, Py4JJavaError, PySparkException) as exc:
        log.warning(
            "cannot list %s, check the address and the permissions: %s", address, exc
        )
        return None
    health_df = publishing.check_published(files_df, decode_pages=not footers_only)
    sample_files_df = files_df.join(
        health_df.selectExpr("fullest_file AS file_path"), "file_path", "left_semi"
    )
    for file_path, first_rows in read_first_rows(sample_files_df, 5):
        print(file_path)
        try:
            preview_df = spark.createDataFrame(first_rows)
            preview_df.printSchema()
            preview_df.show()
        except (ValueError, Py4JJavaError, PySparkException):
            # Spark doesn't support every Parquet type.
            print(first_rows)
    return health_df


def audit_bucket(
    spark: SparkSession, folder: str, listing: str, prefix: str = ""
) -> DataFrame:
    """Reconcile dataset files with a table that lists a bucket's objects."""
    files_df = open_dataset_files(spark, folder)
    objects_df = open_table(spark, listing)
    return audits.audit_published_files(
        files_df, objects_df, Bucket("", prefix).key_prefix
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from datasets produced by any Parquet writer, skipping corrupt files."""
    return maintenance.load_data_files(open_dataset_files(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each data file's schema differs from the record schema."""
    return audits.schema_drift(read_footers(open_dataset_files(spark, folder)))


def layout(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of files and row groups in each dataset."""
    return audits.summarize_dataset_layout(
        read_footers(open_dataset_files(spark, folder))
    )


def compact(
    spark: SparkSession, folder: str, output: str, single_file: bool = False
) -> DataFrame:
    """Compact datasets of small, mixed-schema or corrupt files to a new location, using the record schema."""
    return maintenance.compact_datasets(
        open_dataset_files(spark, folder), output, single_file
    )


def rightsize(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Merge a dataset's small files and split its oversized ones in place, leaving the rest unchanged."""
    return rightsizing.rightsize(
        spark, *resolve_dataset_folders(spark, folder), target_bytes
    )
