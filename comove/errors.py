"""Custom exceptions raised by the library."""


class SetupError(ValueError):
    """A required setting, input or column is missing or invalid."""


class WriteConflict(RuntimeError):
    """Another writer changed a table between this one's read and its commit."""
