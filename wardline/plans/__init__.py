"""Query plans: each function takes the clinical tables and returns a DataFrame
(or a result object whose DataFrames a caller writes)."""
