"""Fault injection that simulates a cluster failure in the middle of a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from wardline.sources.results import ResultTable


@contextmanager
def stopped_while_saving(table: str) -> Iterator[None]:
    """Make the wrapped job fail after it writes the files for `table` but before it commits them."""
    original_commit = ResultTable._commit

    def commit_or_fail(result_table: ResultTable, *args) -> None:
        if result_table.path.endswith(f"/{table}"):
            raise RuntimeError("stopped on purpose")
        original_commit(result_table, *args)

    with patch.object(ResultTable, "_commit", commit_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
