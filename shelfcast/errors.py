"""Exceptions for input and configuration errors that the user can fix."""


class ShelfcastError(Exception):
    """Base class for all shelfcast errors."""


class InputError(ShelfcastError, ValueError):
    """An input is missing, lacks a required column or is otherwise invalid for the job."""


class SetupError(ShelfcastError, RuntimeError):
    """The Spark session is missing configuration that the job requires."""
