"""Exceptions that let a scheduler distinguish application errors from infrastructure errors."""


class CoverbookError(Exception):
    """Base class for all coverbook exceptions."""


class NoInputFilesError(CoverbookError):
    """No input files were found, so a refresh would overwrite valid tables with empty ones."""


class NotStagedError(CoverbookError):
    """A report depends on a table that has not been staged."""


class UnusableStorageError(CoverbookError):
    """A directory cannot be used as requested, so nothing was written."""


class RejectedInputError(CoverbookError):
    """A run in strict mode encountered input that would normally be quarantined."""


class NotConvergedError(CoverbookError):
    """An iterative job reached its iteration limit without converging."""
