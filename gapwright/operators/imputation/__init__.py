"""Missing-value imputation methods, from constant fills to chained equations, and tools to evaluate them."""
