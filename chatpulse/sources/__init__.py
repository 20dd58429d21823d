"""Schemas, table readers, stream sources and sinks."""
