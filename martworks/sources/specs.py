"""Job definitions read from YAML spec files.

A spec file is any file ending in ``.yml`` or ``.yaml`` below a directory, at
any depth, read in sorted path order.  ``task_type: import`` copies a table
between two named connections; ``task_type: insert`` builds a mart from a SQL
file.  Any other type fails the whole run before any work starts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import yaml

SPEC_EXTENSIONS = (".yml", ".yaml")
TASK_TYPES = ("import", "insert")


@dataclass(frozen=True)
class TaskSpec:
    path: str
    task_type: str
    table: str
    target_table: str | None = None
    conn_id: str | None = None
    target_conn_id: str | None = None
    sql: str | None = None
    # Optional parallel read of the source: a numeric column and a task count.
    partition_column: str | None = None
    num_partitions: int | None = None

    @property
    def sql_path(self) -> str | None:
        """The SQL file, resolved against the spec file's folder when relative."""
        if self.sql is None:
            return None
        if os.path.isabs(self.sql):
            return self.sql
        return os.path.join(os.path.dirname(self.path), self.sql)


def discover(spec_dir: str) -> list[TaskSpec]:
    """All spec files below ``spec_dir``, in sorted path order, validated."""
    paths = []
    for folder, _, files in os.walk(spec_dir):
        for name in files:
            if name.endswith(SPEC_EXTENSIONS):
                paths.append(os.path.join(folder, name))
    specs = []
    for path in sorted(paths):
        with open(path, encoding="utf-8") as fh:
            raw = yaml.safe_load(fh) or {}
        task_type = raw.get("task_type")
        if task_type not in TASK_TYPES:
            raise ValueError(f"{path}: task_type must be import or insert, not {task_type!r}")
        specs.append(TaskSpec(
            path=path,
            task_type=task_type,
            table=raw.get("table"),
            target_table=raw.get("target_table"),
            conn_id=raw.get("conn_id"),
            target_conn_id=raw.get("target_conn_id"),
            sql=raw.get("sql"),
            partition_column=raw.get("partition_column"),
            num_partitions=int(raw["num_partitions"]) if raw.get("num_partitions") else None,
        ))
    return specs
