"""Reference SQL that specifies the expected output of each exact (non-approximate) job.

Each job's query is stored next to its code as ``sql/NAME.sql``, in the DuckDB dialect and not tuned for scale. Tests
compare the Spark results against these queries. A directive such as ``-- uses: split_log_records AS texts, parsed_texts``
includes other files as common table expressions (CTEs), each of which can reference the preceding ones.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements in the package and ``extra_dirs``, keyed by name, with dependencies inlined as CTEs."""
    files = [
        path
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    ]
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def inline_dependencies(name: str) -> str:
        uses_match = _USES_PATTERN.search(sql_by_name[name])
        if not uses_match:
            return sql_by_name[name]
        dependencies = [entry.split(" AS ") for entry in uses_match[1].split(", ")]
        ctes = ",\n".join(
            f"{names[-1]} AS (\n{inline_dependencies(names[0])})"
            for names in dependencies
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})\n"

    return {name: inline_dependencies(name) for name in sql_by_name}
