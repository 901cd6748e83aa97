"""Readers and decoders for the raw feeds: tables, queue messages, landed files, stop pages, dumps."""
