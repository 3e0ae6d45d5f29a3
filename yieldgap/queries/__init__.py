"""Named queries: functions of ``(spark, data_dir)`` that run on a dataset and return a DataFrame.

A dataset is a folder of Parquet tables (see :mod:`yieldgap.sources.dataset`). Queries never write to it. Those
that run a job with side effects do so in a sandbox and return the job's output.

Where a query can be expressed in plain SQL, ``sql/<name>.sql`` provides a DuckDB equivalent as an independent check.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SQL_FOLDER = resources.files(__name__) / "sql"
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by query name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_duckdb_sql() -> dict[str, str]:
    """Return the DuckDB SQL, including shared CTEs, for each query that has a SQL file."""
    sql_by_file = {
        path.name: path.read_text(encoding="utf-8")
        for path in SQL_FOLDER.iterdir()
        if path.is_file()
    }
    return {
        name.removesuffix(".sql"): prepend_shared_ctes(sql)
        for name, sql in sorted(sql_by_file.items())
    }


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs named in the query's ``-- uses:`` directive."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _resolve_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_ctes(sql: str) -> dict[str, str]:
    ctes = {}
    for name in " ".join(USES_DIRECTIVE_PATTERN.findall(sql)).replace(",", " ").split():
        cte_sql = (SQL_FOLDER / "steps" / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= _resolve_ctes(cte_sql) | {name: cte_sql}
    return ctes
