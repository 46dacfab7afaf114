"""Exception types for failures that callers need to distinguish."""


class KerbsightError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SourceError(KerbsightError):
    """Raised when a source is missing or lacks a required column."""


class NoTrainingRowsError(KerbsightError):
    """Raised when no training rows remain after cleaning, joining and splitting."""


class NoModelError(KerbsightError):
    """Raised when a model is requested but none has been trained or published."""


class OutputError(KerbsightError):
    """Raised when a write would damage existing data at the output path."""
