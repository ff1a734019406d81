"""Exceptions and error handling for jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

log = logging.getLogger(__name__)


class InputError(ValueError):
    """Raised when a required table, column, model or setting is missing or invalid."""


@contextmanager
def surviving_failure_of(what: str) -> Iterator[None]:
    """Log and suppress a model fit failure so that other, independent fits can continue.

    Spark job cancellations are not fit failures and are re-raised to stop the whole job.
    """
    try:
        yield
    except (Py4JJavaError, PySparkException, ValueError, ArithmeticError) as error:
        if "SPARK_JOB_CANCELLED" in str(error):
            raise
        log.exception("%s failed", what)
