"""Expected results as SQL for DuckDB, one ``.sql`` file per query in ``sql/``.

The SQL states what a query returns over the input tables registered as views
under their own names; it is used to test the Spark jobs. A file includes
another one as ``{name}``; those whose name starts with ``_`` only serve that.
Run stamps (processing times) are left out of the SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _render(text: str, parts: dict[str, str]) -> str:
    """Substitute shared parts, which may themselves use other parts."""
    for _ in range(len(parts) + 1):
        before = text
        for name, body in parts.items():
            text = text.replace("{" + name + "}", body)
        if text == before:
            break
    return text


def expected_sql() -> dict[str, str]:
    files = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    parts = dict(files)
    return {name: _render(text, parts) for name, text in files.items() if not name.startswith("_")}
