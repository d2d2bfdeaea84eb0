"""Load orchestration: run a single load against a warehouse directory, or many from a model of table definitions."""
