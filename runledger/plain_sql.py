"""Reference implementations of the queries in DuckDB SQL.

Each `.sql` file sits next to the Spark code that it describes. They are written for clarity, not
for scale, and the tests compare the Spark jobs' output against them.
"""

from pathlib import Path

from runledger.catalog import JOB_PACKAGES


def get_reference_sql() -> dict[str, str]:
    """Return every SQL statement, keyed by query name. The SQL refers to tables by their names."""
    root = Path(__file__).parent
    files = sorted(
        file for package in JOB_PACKAGES for file in (root / package).rglob("*.sql")
    )
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
