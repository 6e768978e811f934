"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file is one SELECT over the raw tables (as views of
the same names) and over the building blocks it names on its first line
(``-- needs: a b``).  :func:`reference_sql` inlines those blocks as common
table expressions, so every statement stands alone.  The statements use the
jobs' default parameters and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "stockpulse.plans.sql"


def _read(name: str) -> tuple[list[str], str]:
    text = resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    if not first.startswith("-- needs:"):
        raise ValueError(f"{name}.sql must start with a '-- needs:' line")
    return first[len("-- needs:"):].split(), body.strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(SQL_PACKAGE).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """Self-contained statement for ``name`` with its building blocks inlined."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"cycle through {n}")
        deps, _ = _read(n)
        for d in deps:
            visit(d, path + (n,))
        if n not in order:
            order.append(n)

    visit(name, ())
    blocks = [f"{n} AS (\n{_read(n)[1]}\n)" for n in order[:-1]]
    body = _read(name)[1]
    if not blocks:
        return body
    return "WITH " + ",\n".join(blocks) + f"\nSELECT * FROM (\n{body}\n) AS result"
