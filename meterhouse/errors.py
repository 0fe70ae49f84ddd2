"""Exceptions that tell the user what to fix before rerunning a job."""


class MeterhouseError(Exception):
    """Base class for all errors raised explicitly by this library."""


class ConfigurationError(MeterhouseError):
    """A required setting is missing or invalid."""


class MissingTableError(MeterhouseError):
    """An input table or file does not exist."""


class LayoutError(MeterhouseError):
    """The input columns cannot be mapped to the expected schema."""


class UnreadableFileError(MeterhouseError):
    """A source file is corrupt or is not a Parquet file."""


class InventoryError(MeterhouseError):
    """The raw table is empty or contains unexpected years."""


class LoadError(MeterhouseError):
    """A load's output could not be committed as written."""
