"""User-facing exceptions with actionable error messages."""


class PostlensError(Exception):
    """Base class for all exceptions raised explicitly by this package."""


class InputError(PostlensError):
    """An input table, file or setting is missing or invalid."""


class TrainingError(PostlensError):
    """A model cannot be fitted on the training examples."""


class StoreError(PostlensError):
    """An output store lacks a table, or another writer changed it first."""
