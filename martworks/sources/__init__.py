"""Stores, spec files, full-table replication and safe table replacement."""

from martworks.sources.materialize import materialize
from martworks.sources.replicate import multiset_audit, replicate_table, replicate_tables, replication_audit
from martworks.sources.specs import TaskSpec, discover
from martworks.sources.stores import CatalogStore, FolderStore, JdbcStore, Partitioning, Store

__all__ = [
    "CatalogStore", "FolderStore", "JdbcStore", "Partitioning", "Store", "TaskSpec", "discover",
    "materialize", "multiset_audit", "replicate_table", "replicate_tables", "replication_audit",
]
