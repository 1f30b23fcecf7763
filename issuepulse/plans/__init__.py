"""Named jobs: each reads the tables from a folder and returns its result.

Every job has the signature ``job(spark, tables_dir, **parameters)``; the
parameters default to the production settings (24-hour window, last three
hours counted three times, top 20 and so on).
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of job ``name`` over its default parameters.

    The text queries views named like the tables. It serves as an independent
    statement of what the job returns, for tests.
    """
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
