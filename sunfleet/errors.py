"""Errors that callers may want to handle."""


class NotFittedError(RuntimeError):
    """Raised when an estimator is used before it has been fitted."""


class MissingArtifactError(LookupError):
    """Raised when the store has no loadable scaler or model with the requested name."""


class UnreachableFilesError(OSError):
    """Raised when a directory contains files that cannot be listed and would be silently skipped on read."""


class ConcurrentRunError(RuntimeError):
    """Raised on a write conflict between concurrent runs. The later run is not committed and has no effect."""
