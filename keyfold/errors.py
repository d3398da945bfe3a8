"""Exception types defined by the library."""


class KeyfoldError(Exception):
    """Base class for all errors raised by this library."""


class BatchRefused(KeyfoldError):
    """An entire batch was rejected before any of its rows were written.

    ``verdict`` is one of ``reserved_column``, ``missing_key``, ``schema_drift``, ``null_key``,
    ``duplicate_key``, ``stale_stamp`` and ``passed_over``.
    """

    def __init__(self, verdict: str, message: str):
        super().__init__(message)
        self.verdict = verdict


class MissingTable(KeyfoldError):
    """The path has no commits, or the requested commit no longer exists."""


class DamagedStore(KeyfoldError):
    """Stored data exists but is corrupt or inconsistent; it is never treated as empty."""


class ConcurrentWrite(KeyfoldError):
    """Another writer committed since this handle was opened."""
