"""Column expressions built from Spark's built-in functions (no Python UDFs),
so they stay inside whole-stage code generation."""
