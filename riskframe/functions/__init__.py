"""Column expressions: text and date parsing, risk scores and explanation text."""
