"""Exceptions for input and configuration problems that the user can fix."""


class HoldfastError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class SchemaError(HoldfastError):
    """A declared column is missing from the input or has the wrong type."""


class MalformedValueError(HoldfastError):
    """A value could not be parsed as its column's type during a strict load."""


class NotEnoughHistoryError(HoldfastError):
    """The sales history is too short to build the requested datasets."""


class SetupError(HoldfastError):
    """The Spark session configuration or a parameter is invalid for the job."""
