"""Tests for hierarchy inheritance and roll-ups against a Python reference traversal.

Includes trees too deep to be covered by a single level of paths.
"""

import random
from collections import Counter

import pytest

from folhinha.operators.hierarchy import UnitHierarchy
from tests.support import make_input_df, collect_sorted_rows, settings

HIERARCHY_CASES = {
    "chain of exactly one level": {unit: unit - 1 for unit in range(1, 17)},
    "one parent of all": dict.fromkeys(range(2000), 0),
    "deep chain": {unit: unit - 1 for unit in range(1, 301)},
    "long loop with a tail": {unit: unit - 1 or 40 for unit in range(1, 71)},
    "loops of two long steps": {
        unit: unit // 32 * 32 + (unit + 1) % 32 for unit in range(64)
    },
    "tangle": dict(
        enumerate(random.Random(3).choices([*range(300), None, 999], k=300))
    ),
}


def get_ancestor_chain(parents, unit):
    ancestors = []
    while unit in parents and unit not in ancestors:
        ancestors.append(unit)
        unit = parents[unit]
    return ancestors


@pytest.fixture(params=HIERARCHY_CASES)
def parents(request, spark):
    """Yield each case's unit-to-parent mapping.

    The skewed case disables broadcast joins to exercise the salted joins used for large trees.
    """
    threshold = "-1" if request.param == "one parent of all" else "10m"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield HIERARCHY_CASES[request.param]


def test_inherit_and_roll_up_match_python_reference(spark, parents):
    edges = (
        {"calendar_id": unit, "parent_id": parent} for unit, parent in parents.items()
    )
    specs_df = make_input_df(spark, "calendar_specs", edges)
    hierarchy = UnitHierarchy(specs_df)
    values_df = specs_df.selectExpr(
        "calendar_id", "calendar_id div 9 AS name", "calendar_id + 1 AS value"
    )

    expected_sources, expected_totals = {}, Counter()
    for unit in parents:
        for depth, ancestor in enumerate(get_ancestor_chain(parents, unit)):
            expected_sources.setdefault((unit, ancestor // 9), (ancestor, depth))
            expected_totals[ancestor, unit // 9] += unit + 1

    inherited_df = hierarchy.inherit(values_df, ["name"])
    assert collect_sorted_rows(
        inherited_df, "calendar_id", "name", "source_calendar_id", "depth"
    ) == sorted(key + source for key, source in expected_sources.items())
    assert collect_sorted_rows(
        hierarchy.roll_up(values_df, ["name"]), "calendar_id", "name", "value"
    ) == sorted((*key, value) for key, value in expected_totals.items())
