"""Exceptions for expected job failures."""


class ShoptrailError(Exception):
    """Base class for all shoptrail exceptions."""


class MissingSettingError(ShoptrailError):
    """Raised when a job is started without a required setting."""


class MissingDatasetError(ShoptrailError):
    """Raised when an input dataset does not exist."""


class KeyConflictError(ShoptrailError):
    """Raised when a write would violate a table's primary key constraint."""


class FolderInUseError(ShoptrailError):
    """Raised when another writer has already written to the output directory."""


class NotConvergedError(ShoptrailError):
    """Raised when an algorithm does not converge within its iteration limit."""
