"""Exceptions that abort a job."""


class InvalidTable(ValueError):
    """The data does not match the table's declared schema or key constraints."""


class RowCountMismatch(RuntimeError):
    """The written table's row count differs from the input row count."""


class ConcurrentWrite(RuntimeError):
    """Another job committed to the same location first. No changes were applied; retry the job."""
