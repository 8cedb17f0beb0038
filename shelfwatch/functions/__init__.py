"""Column expressions and an HTML parser that runs on executors."""
