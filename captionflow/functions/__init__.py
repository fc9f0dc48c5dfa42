"""Column-expression builders shared by the operators (text folding, time parsing, hashing)."""
