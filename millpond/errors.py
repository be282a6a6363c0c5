"""Exceptions raised by data lake operations."""


class LakeError(Exception):
    """Base class for this library's exceptions."""


class NoDataError(LakeError, FileNotFoundError):
    """The requested table, version, snapshot or batch set does not exist."""


class TableExistsError(LakeError):
    """The target table of a write in error mode already exists."""


class SchemaMismatchError(LakeError):
    """The columns of the incoming rows do not match the table's schema."""


class ConcurrentWriteError(LakeError):
    """Another writer committed first. No changes from this write became visible, so it can be retried."""


class RunRefusedError(LakeError):
    """A run failed validation and must not be published."""
