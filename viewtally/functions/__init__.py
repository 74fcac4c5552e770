"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""
