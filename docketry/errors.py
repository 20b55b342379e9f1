"""Job exceptions with user-facing error messages."""


class JobError(Exception):
    """Base class for job failures."""


class MissingInput(JobError):
    """An input path does not exist or is not of the expected kind."""


class OutputExistsError(JobError):
    """A write would overwrite the output of an earlier or concurrent run."""


class ValidationError(JobError):
    """Data failed a schema, count or checksum check."""
