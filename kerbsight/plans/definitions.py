"""Reference DuckDB SQL that the tests compare query results against.

Each file in `sql/` defines one relation over the tables of a data directory, written for clarity
rather than scale. A `-- uses: a, b` line declares the relations it depends on, and `${a}` inlines
another file's definition so that it can be applied to different inputs.
"""

import re
from importlib.resources import files


def build_sql_definition(name: str) -> str:
    """Build the complete SQL statement for the relation in `sql/<name>.sql`."""
    return with_dependencies(_read_sql(name))


def with_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    relations: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in uses_match[1].split(", ") if uses_match else []:
            if name not in relations:
                collect_dependencies(_read_sql(name))
                relations[name] = _read_sql(name)

    collect_dependencies(statement)
    relations["result"] = statement
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in relations.items())
    ctes = re.sub(r"\$\{(\w+)\}", lambda match: build_sql_definition(match[1]), ctes)
    return f"WITH {ctes}\nSELECT * FROM result"


def _read_sql(name: str) -> str:
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
