"""Reference DuckDB SQL queries that define each job's expected output from the input tables.

Each `sql/<name>.sql` next to a job's code is a straightforward implementation that is not optimized for
scale. Tests validate the Spark jobs against these queries. A query can reference another by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def load_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return all reference queries by name, each with its dependencies inlined as CTEs."""
    paths = [
        path
        for sql_dir in (Path(__file__).parent, *extra_dirs)
        for path in sorted(sql_dir.rglob("*.sql"))
    ]
    queries = {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}
    deps = {
        name: sorted(set(re.findall(r"(?:FROM|JOIN) (\w+)", sql)) & set(queries))
        for name, sql in queries.items()
    }
    topo_order = list(TopologicalSorter(deps).static_order())

    def resolve_deps(name: str) -> set[str]:
        return {name}.union(*map(resolve_deps, deps[name]))

    def build_query(name: str) -> str:
        ctes = [
            f"{dep} AS (\n{queries[dep]}\n)"
            for dep in sorted(resolve_deps(name), key=topo_order.index)
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}
