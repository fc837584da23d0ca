"""Column expressions shared by the operators.

Everything here returns a ``Column`` (or adds columns with built-in
operators), so it stays inside whole-stage code generation.
"""
