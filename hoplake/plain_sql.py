"""DuckDB reference queries that the tests use to validate the Spark jobs' results.

Each is stored in the ``sql`` folder of its query's package and reads the input tables by name. They
are written for clarity, with whole-key windows and all-pairs joins, and only suit small datasets. A
statement includes a shared fragment with ``{{name}}``, or ``{{name(x)}}`` to substitute ``x`` for its ``$input``.
"""

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_INCLUDE = re.compile(r"\{\{(\w+)(?:\((.*?)\))?\}\}")


def render_sql(name: str, argument: str = "") -> str:
    """Return the named SQL statement with its includes expanded recursively."""
    template = STATEMENTS[name].read_text(encoding="utf-8").replace("$input", argument)
    return _INCLUDE.sub(
        lambda match: f"(\n{render_sql(match[1], match[2] or '')})", template
    )
