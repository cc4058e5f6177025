"""Exceptions that abort a job before it publishes any output."""


class InputError(ValueError):
    """Raised when a job's input data or arguments are invalid."""


class EmptyBatchError(InputError):
    """Raised when a load contains no valid records."""


class MalformedRecordError(InputError):
    """Raised when a record cannot be decoded and quarantining is disabled."""
