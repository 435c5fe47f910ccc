"""Source schemas, strict readers and mart sinks."""

from salesmart.sources.readers import SchemaMismatch, Sources, check_schema, read_source
from salesmart.sources.schemas import SOURCE_SCHEMAS

__all__ = ["SOURCE_SCHEMAS", "SchemaMismatch", "Sources", "check_schema", "read_source"]
