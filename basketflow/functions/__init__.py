"""Column expressions shared by the operators."""
from basketflow.functions.names import name_key

__all__ = [
    "name_key",
]
