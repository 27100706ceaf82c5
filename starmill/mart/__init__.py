"""Data mart storage: table definitions, release publishing and constraint validation."""
