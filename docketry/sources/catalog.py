"""Input tables for the named queries. Each is stored in the tables directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from docketry.schema import STORED_SCHEMA
from docketry.session import prepare_session
from docketry.sources.filesystem import Location
from docketry.sources.frames import ensure_min_partitions

FILES_SCHEMA = "file_path STRING, modified_at TIMESTAMP, file_bytes BINARY"
DELIVERIES_SCHEMA = "delivery_id BIGINT, file_path STRING, modified_at TIMESTAMP, received_at TIMESTAMP, file_bytes BINARY"
ARCHIVES_SCHEMA = "archive_path STRING, fetched_at TIMESTAMP, archive_bytes BINARY"
OBJECTS_SCHEMA = (
    "object_key STRING, size_bytes BIGINT, md5_hex STRING, uploaded_at TIMESTAMP"
)

TABLE_SCHEMAS = {
    "applications": STORED_SCHEMA,
    "raw_files": FILES_SCHEMA,
    "file_deliveries": DELIVERIES_SCHEMA,
    "year_archives": ARCHIVES_SCHEMA,
    "dataset_files": FILES_SCHEMA,
    "bucket_objects": OBJECTS_SCHEMA,
    "mirror_archives": ARCHIVES_SCHEMA,
    "export_files": FILES_SCHEMA,
}


def get_table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Also calls `prepare_session`, since named queries accept any session."""
    location = Location(spark, get_table_path(tables_dir, name))
    return (
        prepare_session(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(location.pattern)
    )


def read_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the table of extracted files, with enough partitions to parse them on all cores."""
    return ensure_min_partitions(
        read_table(spark, tables_dir, "raw_files"), "file_path"
    )
