"""Column expressions shared by the reports: date keys, exact rounding, text clean-up."""
