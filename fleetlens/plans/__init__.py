"""The model: staging, intermediate tables, dimensions, facts, marts and the run."""
