"""Exception types raised by the jobs."""


class DataError(ValueError):
    """The input data is invalid for the job, for example a split that is missing a class."""


class MissingOutputError(FileNotFoundError):
    """A required table or document has not been fully written by an upstream stage."""
