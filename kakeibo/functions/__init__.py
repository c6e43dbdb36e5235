"""Column expressions shared by the operators: cleaning, codes, dates, money, hashes."""
