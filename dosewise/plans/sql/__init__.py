"""DuckDB SQL of the claim queries: what each query returns, for checking the Spark jobs.

Each ``NAME.sql`` file beside this module states what the query ``NAME``
returns over the raw input tables, registered as views under their table
names. Steps shared by several queries live in ``_claim_steps.sql`` and are
put in where a file says ``{{claim_steps}}``.
"""

from __future__ import annotations

from importlib import resources

SHARED = {"{{claim_steps}}": "_claim_steps"}


def read_sql(name: str) -> str:
    """The complete SQL of one query, shared steps put in."""
    return with_shared_steps(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def with_shared_steps(text: str) -> str:
    """SQL text with every shared-step marker replaced by the steps' SQL."""
    for marker, fragment in SHARED.items():
        if marker in text:
            text = text.replace(
                marker, resources.files(__package__).joinpath(f"{fragment}.sql").read_text())
    return text


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query that has one."""
    names = sorted(e.name[:-4] for e in resources.files(__package__).iterdir()
                   if e.name.endswith(".sql") and not e.name.startswith("_"))
    return {n: read_sql(n) for n in names}
