"""Column expressions: exact rounding, feature rules and request parsing.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""
