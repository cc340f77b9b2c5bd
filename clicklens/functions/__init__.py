"""Column expressions shared by the jobs: cleaning, strict parsing, id lists,
packed records and exact rounding.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""
