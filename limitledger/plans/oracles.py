"""Reference SQL (DuckDB dialect) stating what a query returns, one ``.sql`` file per query
under ``plans/sql``; shared steps live under ``plans/sql/parts``.

A file may start with ``-- with: a, b``: the named files are then placed in front of it as
common table expressions (expanded the same way), so every entry is one self-contained
statement over the extract tables.  Tests run each statement in DuckDB over the same
tables and compare it with the Spark query of the same name.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "-- with:"


def _folder():
    return resources.files("limitledger.plans").joinpath("sql")


def _sources() -> dict[str, str]:
    texts = {}
    for folder in (_folder().joinpath("parts"), _folder()):
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                texts[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return texts


def _expand(name: str, texts: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular SQL dependency through {name}")
    text = texts[name].strip()
    lines = text.splitlines()
    needs: list[str] = []
    if lines and lines[0].startswith(_PREFIX):
        needs = [n.strip() for n in lines[0][len(_PREFIX):].split(",") if n.strip()]
        text = "\n".join(lines[1:]).strip()
    body = text.rstrip(";")
    if not needs:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_expand(n, texts, seen + (name,))}\n)" for n in needs)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS {name}_result"


def oracle_queries() -> dict[str, str]:
    """Query name to one DuckDB statement over the extract tables."""
    texts = _sources()
    names = [e.name[: -len(".sql")] for e in _folder().iterdir() if e.name.endswith(".sql")]
    return {name: _expand(name, texts) for name in sorted(names)}
