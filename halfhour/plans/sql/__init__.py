"""Reference SQL, in DuckDB's dialect, stating what each query returns.

Each ``<name>.sql`` file is one SELECT over the input tables, named as in a data folder (``ci_raw``,
``elexon_raw``, ``neso_raw``, ...), or over other reference queries it lists on a ``-- requires:`` line.
:func:`reference_sql` inlines those as common table expressions, so the result is one self-contained
statement. The files are written independently of the Spark plans (DuckDB's own JSON functions unpack the
payloads) and serve as their test oracle.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REQUIRES = re.compile(r"^-- requires: (.*)$", re.M)


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def requirements(name: str) -> list[str]:
    m = _REQUIRES.search(sql_text(name))
    return m.group(1).split() if m else []


def reference_sql(name: str) -> str:
    """Reference SQL ``name`` with every statement it requires inlined, as one statement."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in requirements(n):
            visit(dep)
        if n not in order:
            order.append(n)

    for dep in requirements(name):
        visit(dep)
    ctes = [f"{dep} AS (\n{sql_text(dep)}\n)" for dep in order]
    ctes.append(f"reference_result AS (\n{sql_text(name)}\n)")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM reference_result"
