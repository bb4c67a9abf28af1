"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each statement lives in ``plans/sql/<query>.sql``. It runs over the input
tables and over the library's own staging, fact and mart tables, registered as
views ``staged``, ``fact``, ``daily`` and ``latest``. ``{mean(x)}`` expands to a
mean rounded half away from zero to 8 decimals, computed exactly from the sum
and count.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
MODEL_VIEWS = ("staged", "fact", "daily", "latest")


def _mean(expr: str) -> str:
    total = f"sum({expr})"
    n = f"count({expr})"
    units = f"(CAST(abs({total}) * 10000 AS HUGEINT) * 10000)"
    q = f"((2 * {units} + {n}) // (2 * {n}))"
    return (f"CAST(CAST(sign({total}) * {q} AS DECIMAL(18,0)) * CAST(0.00000001 AS DECIMAL(9,8))"
            f" AS DECIMAL(16,8))")


def statement(query: str) -> str:
    """The DuckDB statement of one query."""
    text = (SQL_DIR / f"{query}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return re.sub(r"\{mean\(([^{}]*)\)\}", lambda m: _mean(m.group(1)), "\n".join(lines)).strip().rstrip(";")


def oracle_statements(models: bool = True) -> dict[str, str]:
    """Every query with reference SQL, mapped to its statement.

    Without ``models`` only those that read nothing but input tables.
    """
    found = {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
    uses_models = re.compile(rf"\b(FROM|JOIN)\s+({'|'.join(MODEL_VIEWS)})\b", re.IGNORECASE)
    return {n: sql for n, sql in found.items() if models or not uses_models.search(sql)}
