"""Readers of the event feed: tables, topic records, export files, stored documents."""
