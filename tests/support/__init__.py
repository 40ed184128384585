"""Shared test helpers: edge-case tables, assertions, and pure-Python reference implementations of the operators."""
