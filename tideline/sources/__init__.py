"""Readers and writers: tables, file listings, stored payloads and logs."""
