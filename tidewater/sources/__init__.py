"""Readers: message topics, change feeds and database dimensions."""
