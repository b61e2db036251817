"""Reading the study's inputs and writing its outputs."""
from admitrisk.sources.jdbc import jdbc_source
from admitrisk.sources.tables import INPUT_SCHEMAS, StudyTables, read_table, snapshot_scan
from admitrisk.sources.versions import read_current, table_replace

__all__ = [
    "INPUT_SCHEMAS", "StudyTables", "jdbc_source", "read_table",
    "read_current", "snapshot_scan", "table_replace",
]
