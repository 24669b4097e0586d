"""Column expressions for parsing raw text, handling missing values, filtering and computing click metrics."""
