"""Reading tables and writing typed tables, snapshots and views."""

from tablewash.sources.tables import (
    cast_by_position,
    create_table,
    create_table_like,
    create_temp_table,
    create_view,
    drop_table_if_exists,
    read_table,
    table_path,
)
from tablewash.sources.workspace import Workspace

__all__ = [
    "Workspace", "cast_by_position", "create_table", "create_table_like", "create_temp_table", "create_view",
    "drop_table_if_exists", "read_table",
    "table_path",
]
