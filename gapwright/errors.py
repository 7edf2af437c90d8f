"""Exceptions that callers may want to handle separately from Spark failures."""


class UnsuitableDataError(ValueError):
    """The data cannot support the requested step, such as a power transform of a constant column."""
