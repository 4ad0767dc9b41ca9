"""Raw source tables: declared schemas and a lazy, schema-enforcing loader."""

from ledgerloom.sources.raw import RAW_SCHEMAS, RAW_TABLES, SHARED_SCHEMAS, Sources, SchemaMismatch

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "SHARED_SCHEMAS", "Sources", "SchemaMismatch"]
