"""Plain SQL statements of what some queries return, for checking them with DuckDB.

Each file is named after the query it states and reads the stored tables
under their own names (``raw_messages``, ``alert_history``, ...).  A line
``-- @include NAME`` is replaced by the shared prefix in ``NAME.sql``
(files starting with ``_`` are such prefixes, not statements).  Header lines
``-- unchecked: a, b`` name query columns the statement leaves out (write
times, free text), ``-- layout:`` lists the query's whole output in order,
with the SQL type of each unchecked column (``created_ts:TIMESTAMP``), and
``-- digits: n`` asks for doubles compared to ``n`` decimals because the
engines round differently.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    lines = []
    for line in _read(name).splitlines():
        if line.startswith("-- @include "):
            lines.append(_read(line[len("-- @include "):].strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def unchecked_columns(name: str) -> list[str]:
    for line in _read(name).splitlines():
        if line.startswith("-- unchecked:"):
            return [c.strip() for c in line.split(":", 1)[1].split(",") if c.strip()]
    return []


def digits(name: str) -> int:
    for line in _read(name).splitlines():
        if line.startswith("-- digits:"):
            return int(line.split(":", 1)[1])
    return 6


def layout(name: str) -> list[tuple[str, str | None]]:
    """The query's output columns in order, each with its SQL type when unchecked."""
    for line in _read(name).splitlines():
        if line.startswith("-- layout:"):
            cols = []
            for item in line.split(":", 1)[1].split(","):
                col, _, sql_type = item.strip().partition(":")
                cols.append((col, sql_type or None))
            return cols
    return []


def full_statement(name: str) -> str:
    """The statement shaped like the query's whole output.

    Unchecked columns come as typed NULLs in their place, so the result lines
    up with the query column for column; only the checked ones carry values.
    """
    cols = layout(name)
    if not cols:
        return statement(name)
    select = ", ".join(f'CAST(NULL AS {t}) AS "{c}"' if t else f'"{c}"' for c, t in cols)
    return f"SELECT {select}\nFROM (\n{statement(name)}\n) AS checked_rows"


def exact() -> list[str]:
    """Statements whose full result equals the query's column for column, unchecked columns
    aside; doubles agree to about 1e-11 (``digits`` only keeps rounded comparisons off
    rounding boundaries)."""
    return [n for n in available() if not unchecked_columns(n) or layout(n)]
