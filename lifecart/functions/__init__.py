"""Column builders and small scalar statistics helpers."""
