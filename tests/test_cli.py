"""The command line lists and runs every query by name."""

from __future__ import annotations

from salesmart.__main__ import catalog, main


def test_unknown_name_is_a_usage_error(capsys):
    assert main(["no_such_query", "--tables", "/nowhere"]) == 2
