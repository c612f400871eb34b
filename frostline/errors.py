"""Exceptions raised to abort a job."""


class ArchiveError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatch(ArchiveError):
    """The data's columns or types do not match the target schema."""


class VerificationFailed(ArchiveError):
    """A copy could not be verified as complete, so nothing was deleted or replaced."""


class UnfinishedRewrite(ArchiveError):
    """A table rewrite has not finished, so a read would return incomplete data."""


class ScanLimitExceeded(ArchiveError):
    """A report would read more bytes than the scan limit allows."""
