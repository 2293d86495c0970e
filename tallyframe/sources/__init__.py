"""Readers and writers: line tables, text folders, key/value text, bucket reports."""
