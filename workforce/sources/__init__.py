"""Table schemas, readers, CSV sinks and the validated loader."""

from workforce.sources.schemas import SCHEMAS, PRIMARY_KEYS, FACT_TABLES, HR_TABLES
from workforce.sources.tables import read_table, read_tables, shared_dir

__all__ = ["SCHEMAS", "PRIMARY_KEYS", "FACT_TABLES", "HR_TABLES", "read_table", "read_tables", "shared_dir"]
