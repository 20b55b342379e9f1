"""File system metadata operations through the Hadoop API, using Spark's credentials."""

import os
import re
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

from docketry.errors import MissingInput, OutputExistsError

# Stores on which renaming a folder copies every object in it.
OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs")

# Per-process suffix for temporary files that are later renamed into place.
_TEMP_SUFFIX = f".{uuid4().hex[:8]}.tmp"


def to_spark_uri(address: str) -> str:
    """Replace the `s3://` scheme (case-insensitive) with `s3a://`, which Spark's S3 connector expects."""
    return re.sub(r"(?i)\As3://", "s3a://", address)


class Location:
    """A file or folder on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, address: str):
        self.spark = spark
        self.address = to_spark_uri(str(address))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.address.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.address

    @cached_property
    def path(self):
        """The Hadoop Path for this location."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.address)

    @cached_property
    def store(self):
        """The Hadoop FileSystem for this location."""
        return self.path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self.store.makeQualified(self.path).toString().rstrip("/")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.address)

    def on_object_store(self) -> bool:
        return self.uri.partition(":")[0] in OBJECT_STORE_SCHEMES

    def exists(self) -> bool:
        return self.store.exists(self.path)

    def is_folder(self) -> bool:
        return self.exists() and self.store.getFileStatus(self.path).isDirectory()

    def require_folder(self) -> "Location":
        if not self.is_folder():
            raise MissingInput(f"{self} does not exist or is not a folder")
        return self

    def require_new(self) -> "Location":
        if self.exists():
            raise OutputExistsError(f"{self} exists already")
        return self

    def make_folder(self) -> "Location":
        self.store.mkdirs(self.path)
        return self

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names. Intended for listing years or partitions, not folders of data files."""
        if not self.is_folder():
            return []
        statuses = self.store.listStatus(self.path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def matches(self, glob_pattern: str) -> list[str]:
        """Return the names in this folder that match `glob_pattern`. Intended for part files, not raw file trees."""
        statuses = self.store.globStatus(
            Location(self.spark, f"{self.pattern}/{glob_pattern}").path
        )
        return [status.getPath().getName() for status in statuses or ()]

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        return self.store.getContentSummary(self.path).getLength()

    def read_text(self) -> str:
        stream = self.store.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self) -> None:
        self.store.create(self.path).close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. If two writers race, one fails."""
        if self.on_object_store():
            self.require_new()._write_text(text)
        else:
            temp_file = Location(
                self.spark, f"{self.address}.{uuid4().hex}{_TEMP_SUFFIX}"
            )
            temp_file._write_text(text)
            temp_file.rename_to(self)

    def _write_text(self, text: str) -> None:
        # Use a conditional write so that S3 rejects the upload if the key was created concurrently.
        builder = self.store.createFile(self.path).recursive().overwrite(False)
        stream = builder.opt("fs.option.create.conditional.overwrite", "true").build()
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename this, but never over something else."""
        target.require_new()
        if (
            self.address.endswith(_TEMP_SUFFIX)
            and self.uri.startswith("file:")
            and self._link_to(target)
        ):
            self.store.delete(self.path, False)
        elif not self.store.rename(self.path, target.path):
            raise OutputExistsError(f"{target} cannot be created")

    def _link_to(self, target: "Location") -> bool:
        """Try to create a hard link at `target` and return whether it succeeded; some mounts don't support links.

        Unlike a local rename, linking never overwrites a file that was created concurrently.
        """
        try:
            os.link(self.uri.removeprefix("file:"), target.uri.removeprefix("file:"))
        except FileExistsError:
            raise OutputExistsError(f"{target} exists already") from None
        except OSError:
            return False
        return True
