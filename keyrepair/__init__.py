"""Audit and repair one-to-one key mapping tables with Apache Spark."""

from keyrepair.mapping import NAME, UUID, Mapping, MappingSpec

__all__ = ["NAME", "UUID", "Mapping", "MappingSpec"]
