"""Column expressions shared by the operators: time parsing, ids, scores, JSON checks."""
