"""Complete jobs: each function reads the input tables and returns a result DataFrame."""
