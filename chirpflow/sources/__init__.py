"""Readers for the message tables and for landed CSV exports."""

from chirpflow.sources.tables import messages, read_table, scored_rows, corrections

__all__ = ["messages", "read_table", "scored_rows", "corrections"
           ]
