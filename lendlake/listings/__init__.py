"""Common queries over the tables, each built around a single relational operation."""
