"""Reusable DataFrame operators.

All are lazy: they add nodes to the logical plan and leave strategy choices
(broadcast or shuffle join, partial aggregation, skew splitting) to Catalyst
and adaptive query execution.
"""

from starmart.operators.basic import (
    project, rename, derive, apply_if_present, fill_nulls, with_constant,
    preview, row_count, deduplicate,
)
from starmart.operators.joins import left_join, group_mean, enrich
from starmart.operators.ranking import count_smaller, rank_desc_within, top_k_with_ties
from starmart.operators.graph import connected_components

__all__ = [
    "project", "rename", "derive", "apply_if_present", "fill_nulls", "with_constant",
    "preview", "row_count", "deduplicate",
    "left_join", "group_mean", "enrich",
    "count_smaller", "rank_desc_within", "top_k_with_ties", "connected_components",
]
