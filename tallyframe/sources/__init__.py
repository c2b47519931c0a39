"""Readers with declared schemas, and stored tables, views and snapshots."""

from tallyframe.sources.schemas import SCHEMAS, schema_of
from tallyframe.sources.tables import (
    SchemaMismatch,
    publish_view,
    read_table,
    replace_table,
    storage_root,
    table_exists,
)

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "publish_view",
    "read_table",
    "replace_table",
    "schema_of",
    "storage_root",
    "table_exists",
]
