"""Column expressions shared by the operators: text to numbers, day-first
dates and column-name normalisation. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""
