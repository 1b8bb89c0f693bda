"""Reference SQL for each query, used to validate results with DuckDB.

Each package keeps these statements in its `sql` folder. They define a query's result as directly as
possible, without the optimizations that the Spark code needs for large data. A statement may reference
another one by name, as if it were a table, or inline it as `$name` to run it on different input.
`Calendar` dates and `Business` settings are substituted with the same placeholder syntax.
"""

from __future__ import annotations

import re
from dataclasses import asdict
from functools import cache
from pathlib import Path
from string import Template

from funnelworks.business import LENIENT_BUSINESS, Business
from funnelworks.config import DEFAULT_CALENDAR, Calendar
from funnelworks.functions.payloads import SPHERE_PATTERN

TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
# The default sphere regex without its atomic group, which is only an optimization and is unsupported in DuckDB.
PLAIN_SPHERE_PATTERN = r'(?s)[{]"(.*)":[{]'
# Queries that run with non-default business settings.
BUSINESS_OVERRIDES = {"configured_funnel_report": LENIENT_BUSINESS}


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return list(_files())


def build_statement(
    name: str, calendar: Calendar = DEFAULT_CALENDAR, business: Business | None = None
) -> str:
    """Build a self-contained SQL statement that reads only the nine input tables."""
    business = business or BUSINESS_OVERRIDES.get(name, Business())
    settings = {
        setting: _to_sql_literal(value) for setting, value in asdict(business).items()
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        for table in TABLE_NAME_PATTERN.findall(sql):
            if table in _files() and table not in ctes:
                add_cte(table)
        template = Template(sql)
        subquery_names = [
            identifier
            for identifier in template.get_identifiers()
            if identifier in _files()
        ]
        subqueries = {
            subquery_name: build_statement(subquery_name, calendar, business)
            for subquery_name in subquery_names
        }
        ctes[cte_name] = template.substitute(asdict(calendar), **settings, **subqueries)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _to_sql_literal(value: str | int | tuple) -> str:
    if isinstance(value, tuple):
        return f"({', '.join(map(_to_sql_literal, value)) or 'NULL'})"
    value = PLAIN_SPHERE_PATTERN if value == SPHERE_PATTERN else value
    return (
        str(value) if isinstance(value, int) else "'" + value.replace("'", "''") + "'"
    )
