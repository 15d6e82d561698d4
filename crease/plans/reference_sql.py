"""Independent SQL statements of what each analysis returns.

Each file ``sql/<name>.sql`` beside the code that computes ``<name>``
states that answer in plain SQL over the five tables registered under
their own names. The tests run them on DuckDB and compare the Spark
results with them.
"""

from __future__ import annotations

from importlib import resources

# Packages whose ``sql/`` folder holds statements.
PACKAGES = ("crease.plans", "crease.sources")


def _folders():
    for pkg in PACKAGES:
        folder = resources.files(pkg).joinpath("sql")
        if folder.is_dir():
            yield folder


def reference_sql(name: str) -> str:
    """The SQL text of analysis ``name``."""
    for folder in _folders():
        path = folder.joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of all analyses that have a SQL statement."""
    return sorted(p.name[:-4] for folder in _folders() for p in folder.iterdir() if p.name.endswith(".sql"))
