"""Readers and writers: tables, streams, keyed and partitioned sinks."""
