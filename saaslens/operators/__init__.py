"""Reusable DataFrame operators."""

from saaslens.operators.distinct import distinct_rows
from saaslens.operators.latest import pick_per_key
from saaslens.operators.multiset import difference_columns, multiset_counts, multiset_difference
from saaslens.operators.runs import flagged_runs

__all__ = ["distinct_rows", "pick_per_key", "multiset_difference", "multiset_counts", "difference_columns", "flagged_runs"]
