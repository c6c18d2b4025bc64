"""Column expressions shared by the analyses: exact rounding, words, folding, calendar."""
