"""Column expressions that involve no shuffles or I/O."""
