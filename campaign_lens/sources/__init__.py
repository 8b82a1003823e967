"""Readers for the stored tables, saved API pages and uploaded sheets."""

from campaign_lens.sources.tables import SCHEMAS, Tables, read_table, schema_of

__all__ = ["SCHEMAS", "Tables", "read_table", "schema_of"]
