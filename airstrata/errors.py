"""Exceptions and error logging for storage I/O."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger("airstrata")


class IncompleteLayerError(RuntimeError):
    """Raised when reading a layer that no run has finished writing."""


class AreaNameTooLongError(ValueError):
    """Raised when an area name in the catalog is too long to use as a directory name."""


@contextmanager
def reported(action: str) -> Iterator[None]:
    """Log any exception with the ``action`` that failed, then re-raise it."""
    try:
        yield
    except Exception as error:
        logger.error("Could not %s: %s", action, error)
        raise
