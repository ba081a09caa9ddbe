"""Column expressions: payment features, risk rules, exact rounding and text validation."""
