"""Readers and writers at the edges: topic tables, keyed stores, result stores."""
