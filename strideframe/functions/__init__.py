"""Column expressions shared by the operators: labels, value checks, ordering and parsing."""
