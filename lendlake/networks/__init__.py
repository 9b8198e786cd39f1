"""Graph analytics on authors, books and readers."""
