"""Small helpers for building Spark higher-order-function expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Inside lambdas an array expression is recomputed at every use; binding it
    first keeps ring and hull arithmetic linear in the number of accesses.
    """
    return F.transform(F.array(value), body).getItem(0)
