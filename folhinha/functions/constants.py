"""Small lookup tables of values or expressions, inlined in the query plan to avoid joins."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit, when


def constant_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array of numbers, strings, lists or dicts that is constant-folded into a literal."""
    return from_json(lit(json.dumps(list(values))), f"ARRAY<{element_type}>")


def name_at(names: Iterable[str], position: Column, first: int = 1) -> Column:
    """Return the name at ``position``, with positions starting at ``first``."""
    # Avoid element_at: in ANSI mode, its generated code returns the last element for a null index.
    return get(constant_array([None] * first + list(names), "STRING"), position)


def select_by_key(key: Column, branches: Mapping[str, Column]) -> Column:
    """Return the branch matching ``key``, or null. Only the matching branch is evaluated."""
    (name, value), *remaining = branches.items()
    case_expr = when(key == name, value)
    for name, value in remaining:
        case_expr = case_expr.when(key == name, value)
    return case_expr
