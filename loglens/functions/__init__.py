"""Column expressions: the log grammar and derived keys."""
