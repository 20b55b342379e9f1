"""Object store URIs and key prefixes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Bucket:
    """A bucket and the key prefix under which datasets are stored.

    `mount` is a directory to use in place of the bucket, e.g. for a test run or a bucket mounted as a filesystem.
    """

    name: str
    prefix: str = ""
    mount: str | None = None

    @property
    def key_prefix(self) -> str:
        """The normalized prefix, with no leading slash and one trailing slash, or an empty string if unset."""
        trimmed = self.prefix.strip("/")
        return f"{trimmed}/" if trimmed else ""

    @property
    def public_prefix(self) -> str:
        """The S3 URI prefix published to consumers."""
        return f"s3://{self.name}/{self.key_prefix}"

    @property
    def folder(self) -> str:
        """The output directory that jobs write to."""
        root = f"s3://{self.name}" if self.mount is None else self.mount.rstrip("/")
        return f"{root}/{self.key_prefix}"
