"""Readers and writers: stored tables, landed pages, coordinate files, the edit store, documents."""
