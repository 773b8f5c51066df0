"""Independent reference implementations of the queries in plain DuckDB SQL.

Each file contains one SELECT, which can read the input tables and reference other files' results by name.
An ``-- include: <name>`` directive is replaced with the contents of the named file.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"-- include: (\w+)")
_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _sql_path(name: str):
    return resources.files(__name__) / f"{name}.sql"


def _read_with_includes(name: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _read_with_includes(match[1]),
        _sql_path(name).read_text(encoding="utf-8"),
    ).strip()


def has_sql(name: str) -> bool:
    return _sql_path(name).is_file()


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read_with_includes(cte_name)
        for source in _SOURCE_TABLE_PATTERN.findall(sql):
            if source not in ctes and has_sql(source):
                add_cte(source)
        ctes[cte_name] = f"{cte_name} AS (\n{sql}\n)"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
