"""Validation that the optimizer cannot skip."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it exactly once per row.

    The optimizer would inline a projection into downstream filters and prune it if unused, and it
    can push a later null check ahead of a filter. A generator is exempt from these rewrites.
    """
    return F.inline(F.array(struct_col))


def require_endpoints(edge: Column, error_message: Column) -> Column:
    """Return ``struct(src, dst)`` unchanged, or raise ``error_message`` if an endpoint is null."""
    has_endpoints = edge["src"].isNotNull() & edge["dst"].isNotNull()
    return F.when(has_endpoints, edge).otherwise(F.raise_error(error_message))
