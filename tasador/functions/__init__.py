"""Column expressions used by the jobs: parsing, text keys and flags."""
