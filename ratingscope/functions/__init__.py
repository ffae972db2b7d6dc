"""Column expressions shared by the jobs: typing raw text, nested lookups, rounding."""
