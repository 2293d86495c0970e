"""Column expressions shared by the jobs: tokens, fields, money, dates and percent text."""
