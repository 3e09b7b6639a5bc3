"""Readers and writers: parsed tables, raw daily files, stores and exports."""
