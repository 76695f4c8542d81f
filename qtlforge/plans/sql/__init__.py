"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file each.

Each file reads the delivered tables as views named after them.  The tests
run the SQL on DuckDB over the same Parquet tables and compare the result
with the Spark job's.  Steps shared by many queries (the warehouse tables
as common table expressions) live in ``_<part>.sql`` files and are pulled
into a query where it writes ``{{part}}``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this folder."""
    files = {
        item.name[: -len(".sql")]: item.read_text()
        for item in resources.files(__package__).iterdir()
        if item.name.endswith(".sql")
    }
    parts = {name[1:]: text.strip() for name, text in files.items() if name.startswith("_")}
    out = {}
    for name in sorted(files):
        if name.startswith("_"):
            continue
        text = files[name]
        for part, body in parts.items():
            text = text.replace("{{" + part + "}}", body)
        out[name] = text
    return out
