"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file states, over the raw input tables registered as
views under their own names, the result of the query of the same name.
Tests run them in DuckDB and compare with the Spark jobs.  A file may embed
another with ``{{other_name}}`` (expanded recursively).
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_REF = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return _REF.sub(lambda m: load(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
