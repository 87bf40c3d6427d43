"""General DataFrame operators: each takes column names and works on any table."""

from chronicle.operators.joins import anti_join_nullsafe, left_join_split_nulls
from chronicle.operators.ranking import number_rows
from chronicle.operators.running import running_sum
from chronicle.operators.sequences import (
    anchored_windows,
    flag_first,
    follow_up_keys,
    gaps_to_next,
    next_in_sequence,
    split_episodes,
)
from chronicle.operators.versioning import (
    current_state,
    number_versions,
    stack_revisions,
)

__all__ = [
    "anchored_windows",
    "anti_join_nullsafe",
    "current_state",
    "flag_first",
    "follow_up_keys",
    "gaps_to_next",
    "left_join_split_nulls",
    "next_in_sequence",
    "number_rows",
    "number_versions",
    "running_sum",
    "split_episodes",
    "stack_revisions",
]
