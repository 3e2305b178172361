"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file reads the tables as views under their own names.
They are used by the tests to check the Spark jobs on real tables.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The statement of ``name`` with ``{{fragment}}`` includes expanded."""
    text = _read(name)
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + _read("_" + text[start + 2:end]).strip() + text[end + 2:]
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
