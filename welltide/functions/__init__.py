"""Column expressions shared by the operators (all JVM-side built-ins)."""

from welltide.functions import columns

__all__ = ["columns"]
