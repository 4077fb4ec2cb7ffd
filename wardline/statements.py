"""What the jobs compute, stated a second time in plain DuckDB SQL so that tests can compare the two.

Each file in the `sql` folders beside the jobs is one SELECT over the input tables. It may build on
other files, which it names in a line `-- uses: a, b`.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("wardline.plans", "wardline.streaming")
    for file in resources.files(package).joinpath("sql").iterdir()
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_dependencies(name: str, texts: dict[str, str]) -> dict[str, str]:
    if name not in texts:
        text = _SQL_FILES[name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(text):
            for used in line.split(", "):
                _collect_dependencies(used, texts)
        texts[name] = text
    return texts


def has_statement(name: str) -> bool:
    """Whether the result of this name is stated in SQL."""
    return name in _SQL_FILES


def build_query(name: str) -> str:
    """One self-contained query for the result of this name."""
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{text})"
        for step, text in _collect_dependencies(name, {}).items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
