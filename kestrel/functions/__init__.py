"""Column expressions shared by the operators: tokens, decimal parsing, half-up rounding,
number formatting, link-name resolution, and shipping task code to executors."""
