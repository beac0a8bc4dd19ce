"""DuckDB statements that state independently what some jobs return.

Each ``sql/<name>.sql`` file is one statement over the landed tables
(registered as views under their table names) or over the shared steps
``stored_events`` and ``commit_rows``; :func:`statement` stitches the steps a
file uses in front of it as common table expressions.  They serve as test
oracles: the Spark jobs compute from the same tables by a different path.
"""

from __future__ import annotations

from importlib import resources

# Shared steps, in dependency order.
SHARED_STEPS = ("valid_lines", "stored_events", "commit_rows")


def _read(name: str) -> str:
    return resources.files("forgelake.plans").joinpath("sql", f"{name}.sql").read_text()


def statement(name: str) -> str:
    """Complete DuckDB SQL for one job, with the shared steps it needs."""
    body = _read(name)
    used: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for step in SHARED_STEPS:
            if step != name and step not in used and step in text:
                used.add(step)
                pending.append(_read(step))
    ctes = [f"{s} AS (\n{_read(s)}\n)" for s in SHARED_STEPS if s in used]
    if not ctes:
        return body
    lines = body.splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    if rest.upper().startswith("WITH "):
        return "\n".join(comments) + "\nWITH " + ",\n".join(ctes) + ",\n" + rest[5:]
    return "\n".join(comments) + "\nWITH " + ",\n".join(ctes) + "\n" + rest


def available() -> list[str]:
    files = resources.files("forgelake.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
