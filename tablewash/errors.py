"""Exceptions raised by tablewash jobs."""


class TablewashError(Exception):
    """Base class for all tablewash exceptions."""


class ConversionError(TablewashError):
    """Raised when a strictly typed column contains a string that cannot be converted."""


class TableExistsError(TablewashError):
    """Raised when a table to be created already exists."""


class TableMissingError(TablewashError):
    """Raised when a required table does not exist."""


class SchemaMismatchError(TablewashError):
    """Raised when the input schema does not match what a table or operator expects."""


class TooManyColumnsError(TablewashError):
    """Raised when the data would produce more columns than Spark's planner can handle."""


class LoadValidationError(TablewashError):
    """Raised when the contents of a target do not match the data loaded into it."""
