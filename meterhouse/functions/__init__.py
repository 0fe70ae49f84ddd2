"""Column expressions that use only Spark's built-in functions and support code generation."""
