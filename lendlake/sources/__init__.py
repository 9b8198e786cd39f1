"""Table I/O for data files, SQL dump scripts and the versioned store."""
