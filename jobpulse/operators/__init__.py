"""Lazy DataFrame operators, one module per layer of the model."""
