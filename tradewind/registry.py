"""Discovery of the library's queries and the reference SQL that defines their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent


def _is_query(member: object) -> bool:
    return inspect.isfunction(member) and list(
        inspect.signature(member).parameters
    ) == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    """Return all functions with the signature `(spark, data_dir)` in `plans` and `streaming`, keyed by name."""
    queries = {}
    for subpackage in ("plans", "streaming"):
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / subpackage)], f"{__package__}.{subpackage}."
        ):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return queries


def expected_sql(name: str) -> str | None:
    """Load the DuckDB reference query over a dataset's tables from `<name>.sql`, or return None if there is no file."""
    path = next(_PACKAGE_DIR.rglob(f"{name}.sql"), None)
    return expand_sql(path.read_text(encoding="utf-8")) if path else None


def expand_sql(sql: str) -> str:
    """Prepend a CTE for each library query listed in a leading `-- uses: a, b` header."""
    header = re.match(r"-- uses: (.+)\n", sql)
    if not header:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{expected_sql(name)})" for name in header[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql[header.end() :]})\n"
