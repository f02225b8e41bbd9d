"""Reference implementations of the jobs in plain DuckDB SQL.

The statements live in ``sql`` directories next to the jobs, one file per job, and reference tables by
name. They favor clarity over performance, and the tests compare each job's output with its statement's.
Files prefixed with ``_`` contain common table expressions that other files include as ``${name}``.
"""

from pathlib import Path
from string import Template


def get_sql_statements() -> dict[str, str]:
    """Return the reference SQL statements with includes expanded, keyed by job name."""
    sources = {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def expand_includes(sql: str) -> str:
        template = Template(sql)
        includes = {
            name: expand_includes(sources[f"_{name}"]).strip()
            for name in template.get_identifiers()
        }
        return template.safe_substitute(includes)

    return {
        name: expand_includes(sql)
        for name, sql in sources.items()
        if not name.startswith("_")
    }
