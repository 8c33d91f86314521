"""Column expressions shared by the models: text cleaning, lenient parsing,
exact decimal rounding, calendar arithmetic and surrogate keys."""
