"""Reading the input tables and writing report tables."""

from larder.sources.tables import SCHEMAS, read_table
from larder.sources.sinks import merge_latest, read_current, write_table

__all__ = ["SCHEMAS", "read_table", "write_table", "read_current", "merge_latest"]
