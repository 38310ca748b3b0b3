"""Column expressions shared by the jobs: strict text typing, calendar attributes, money and report formatting."""
