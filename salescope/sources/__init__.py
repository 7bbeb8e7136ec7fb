"""Readers and writers: the star-schema tables, CSV exports, the sale feed and sinks."""
