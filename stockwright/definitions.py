"""Reference SQL definitions of job results, used to validate the Spark jobs on a second engine.

Each ``sql/<name>.sql`` next to the code is one DuckDB query over the input tables, using the default
as-of date and parameters. A ``-- uses: a, b`` line declares dependencies on other definitions.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definitions(*extra_folders: Path) -> dict[str, str]:
    """Map each definition name to a SQL statement that includes its dependencies as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    queries = {
        file.stem: file.read_text("utf-8") for f in folders for file in f.rglob("*.sql")
    }
    dependencies = {
        name: [dep for line in _USES_PATTERN.findall(query) for dep in line.split(", ")]
        for name, query in queries.items()
    }
    cte_names, statements = {}, {}
    for name in TopologicalSorter(dependencies).static_order():
        cte_names[name] = [
            *dict.fromkeys(cte for dep in dependencies[name] for cte in cte_names[dep]),
            name,
        ]
        ctes = ",\n".join(f"{cte} AS (\n{queries[cte]})" for cte in cte_names[name])
        statements[name] = f"WITH {ctes}\nSELECT * FROM {name}"
    return statements
