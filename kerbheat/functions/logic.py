"""Helpers for boolean predicates and conditional aggregation."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows in a group that satisfy ``condition``, returning 0 if none do."""
    return F.sum(F.when(condition, value).otherwise(0))
