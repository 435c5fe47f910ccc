"""Reusable DataFrame operators."""

from salesmart.operators.dedup import collapse_copies
from salesmart.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small, lookup_join, skew_split_join
from salesmart.operators.keys import grouped_position_key, position_key
from salesmart.operators.materialize import bucketed, checkpointed, run_concurrently, work_tables
from salesmart.operators.ranking import top_k
from salesmart.operators.reshape import pivot_sum
from salesmart.operators.scalars import combine_single_rows, with_scalars

__all__ = [
    "BROADCAST_ROW_LIMIT", "broadcast_if_small", "bucketed", "checkpointed", "collapse_copies", "combine_single_rows",
    "grouped_position_key", "lookup_join", "pivot_sum", "position_key", "run_concurrently",
    "skew_split_join", "top_k", "with_scalars", "work_tables",
]
