"""Reusable relational steps built from Spark's own operators."""
from ormeau.operators.collections import sorted_values, sorted_values_ignore_case, value_catalog
from ormeau.operators.components import connected_components
from ormeau.operators.duplicates import exact_duplicates
from ormeau.operators.lookup import attach_once, attach_spread, with_total

__all__ = [
    "value_catalog",
    "sorted_values",
    "sorted_values_ignore_case",
    "connected_components",
    "exact_duplicates",
    "attach_once",
    "attach_spread",
    "with_total",
]
