"""Column builders shared by the operators (text, JSON, time)."""
