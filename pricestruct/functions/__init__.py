"""Column expressions and ordered folds used by the operators."""
