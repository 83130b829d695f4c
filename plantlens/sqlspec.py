"""Plain-SQL statements of what the main reports return.

Each ``<name>.sql`` file beside an operator module states one report over the
raw tables, as views named after them, in portable SQL (DuckDB dialect).  The
tests run the Spark operator and the statement on the same input and compare.
A file may start with ``-- uses: a, b`` to build on other statements; they are
prepended as common table expressions in the order given.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("plantlens.operators",)


def _raw(name: str) -> str:
    for pkg in _PACKAGES:
        res = resources.files(pkg).joinpath(f"{name}.sql")
        if res.is_file():
            return res.read_text()
    raise KeyError(name)


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:") :].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_raw(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The full SQL of ``name`` with its dependencies inlined as CTEs."""
    deps: list[str] = []
    _order(name, deps)
    main = _body(_raw(name))
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_body(_raw(d))}\n)" for d in deps)
    if main[:4].upper() == "WITH":
        return f"WITH {ctes},\n{main[4:].lstrip()}"
    return f"WITH {ctes}\n{main}"


def available() -> list[str]:
    names = []
    for pkg in _PACKAGES:
        for res in resources.files(pkg).iterdir():
            if res.name.endswith(".sql"):
                names.append(res.name[: -len(".sql")])
    return sorted(names)
