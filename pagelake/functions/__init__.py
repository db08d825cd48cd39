"""Column expressions shared by the operators: text cleaning, orderings, JSON pages."""
