"""Jobs and queries built from the operators: batch projection, delivery, chunk index."""
