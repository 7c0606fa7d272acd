"""Column-level building blocks: schemas, JSON parsing and scalar helpers."""
