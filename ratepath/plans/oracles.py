"""DuckDB SQL that states what a named job returns, over the same tables
registered as views under their names. Used by the test suite to check the
Spark jobs; each statement lives in ``sql/<job name>.sql``."""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    folder = resources.files("ratepath.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle(name: str) -> str:
    return resources.files("ratepath.plans").joinpath("sql", f"{name}.sql").read_text()
