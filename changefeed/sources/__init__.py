"""Readers and writers: topic records, SSE captures, and the silver/gold tables."""
