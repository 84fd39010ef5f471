import re
from pathlib import Path

from ledgerloom.catalog import discover_queries


def test_docs_list_every_query_with_its_docstring():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = dict(re.findall(r"^\| `(\w+)` \| (.+) \|$", markdown, re.MULTILINE))
    assert documented == {
        name: query_fn.__doc__ for name, query_fn in discover_queries().items()
    }
