"""Declared schemas, table readers and sinks."""

from issuepulse.sources.schemas import SCHEMAS
from issuepulse.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
