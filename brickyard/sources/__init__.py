"""Readers and writers: typed tables, request and callback decoding, export and publishing."""
