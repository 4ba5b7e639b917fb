"""Column expressions: text, numbers, dates, growth and distribution functions."""
