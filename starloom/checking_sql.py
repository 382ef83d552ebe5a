"""Independent DuckDB reference queries that the tests use to validate job output.

Each ``<name>.sql`` is stored next to the code it validates. A ``-- uses: a, b as c`` directive
exposes the result of ``a.sql`` as table ``a`` and replaces input table ``c`` with the result of
``b.sql``.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def build_validation_sql(name: str) -> str:
    """Build the query for ``name``, with dependencies as CTEs so it reads only input tables."""
    paths = {path.stem: path for path in SQL_DIR.rglob("*.sql")}
    ctes = {}

    def add_cte(reference: str) -> None:
        cte_name, _, alias = reference.partition(" as ")
        if cte_name not in ctes:
            query = paths[cte_name].read_text(encoding="utf-8")
            for directive in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
                for dependency in directive.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = query
        if alias:
            ctes[alias] = f"SELECT * FROM {cte_name}\n"

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
