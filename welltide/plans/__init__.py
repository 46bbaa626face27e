"""Composed jobs: per-table entry points and the end-to-end candidate build."""
