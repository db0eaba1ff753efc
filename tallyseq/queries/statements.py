"""DuckDB statements that serve as independent reference implementations of the queries.

A statement references input tables by name, and declares dependencies on other statements on lines starting with
``-- uses:``. A dependency with ``$placeholders`` is declared as ``name(placeholder = value) as alias``.
"""

import re
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_LINE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?:\((.+?)\) as (\w+))?")
_ARGUMENT_PATTERN = re.compile(r"(\w+) = (\w+)")


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str, **placeholders: str) -> str:
    """Render the named statement, prepending its dependencies as common table expressions."""
    body = Template(_SQL_FILES[name].read_text(encoding="utf-8")).substitute(
        placeholders
    )
    ctes = [
        f"{alias or dependency} AS (\n{render_statement(dependency, **dict(_ARGUMENT_PATTERN.findall(arguments)))})"
        for line in _USES_LINE_PATTERN.findall(body)
        for dependency, arguments, alias in _DEPENDENCY_PATTERN.findall(line)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})\n" if ctes else body
