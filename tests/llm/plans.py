"""Helpers for inspecting shuffles in formatted query plans."""

import re


def shuffled_join_keys(plans: str) -> set[tuple[str, ...]]:
    """Return the join keys of each sort-merge or shuffled hash join, which send all rows for a key to one task."""
    return set(
        map(
            _parse_column_names,
            re.findall(r"\) (?:SortMerge|ShuffledHash)Join.*\nLeft keys (.*)", plans),
        )
    )


def shuffled_columns(plans: str) -> set[str]:
    return {
        name
        for columns in re.findall(r"\) Exchange\nInput (.*)", plans)
        for name in _parse_column_names(columns)
    }


def _parse_column_names(columns: str) -> tuple[str, ...]:
    return tuple(re.findall(r"(\w+)#\d", columns))
