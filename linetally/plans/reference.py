"""DuckDB statements of what the queries return, kept beside the queries as .sql files.

Each statement reads the raw tables under their own names (``corpus_lines``,
``access_log_lines``, ``purchase_lines``, ``friend_lines``, ``input_files``,
``documents``) and states the result independently of the Spark plan: the
window of the pair queries, for instance, is spelled out literally as every
later position before the next occurrence of u.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
