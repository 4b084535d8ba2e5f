"""Sinks: versioned table publication and exactly-once document publishing."""

from edgestream.sinks.tables import current_table, publish_table, written_once

__all__ = ["publish_table", "current_table", "written_once"]
