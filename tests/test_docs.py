"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from folhinha.registry import discover_queries

ROOT = Path(__file__).parents[1]


def test_readme_examples_produce_expected_output(spark, small_folder, capsys):
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, {"spark": spark, "folder": small_folder})
    assert re.search(
        r"Abril\| +1\| +5\|\n\| +Março\| +12\| +10\|", capsys.readouterr().out
    )


def test_every_query_is_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert (
        set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE))
        == discover_queries().keys()
    )
