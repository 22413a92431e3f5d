"""Reference implementations of the queries in plain DuckDB SQL over the source tables.

Each statement defines the expected result and is not meant to scale: it may compare all pairs of rows.
A statement declares its dependencies on other statements in a line such as ``-- uses: org_status``.
A dependency such as ``earlier_org_status`` evaluates that statement as of the previous month's run.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)

_PREVIOUS_RUN_PREFIX = "earlier_"

# Substitutions for the previous month's run: two source tables, the first status month and the run month.
_PREVIOUS_RUN_REPLACEMENTS = {
    "account_activity": "known_activity",
    "receivables_daily": "known_receivables",
    "2023-05-01": "2023-04-01",
    "2026-05-01": "2026-04-01",
}


def build_sql_query(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for ``<name>.sql``, searching this package and ``extra_dirs``."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        file.stem: file
        for directory in search_dirs
        for file in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name.startswith(_PREVIOUS_RUN_PREFIX):
            current_sql = build_sql_query(
                cte_name.removeprefix(_PREVIOUS_RUN_PREFIX), *extra_dirs
            )
            ctes[cte_name] = re.sub(
                "|".join(_PREVIOUS_RUN_REPLACEMENTS),
                lambda match: _PREVIOUS_RUN_REPLACEMENTS[match[0]],
                current_sql,
            )
        elif cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
