"""DuckDB SQL reference implementations of some corpus jobs, used by tests to verify results."""

from __future__ import annotations

from importlib import resources


def load_query(name: str) -> str:
    """Load the reference query for the named job from the `sql` directory."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
