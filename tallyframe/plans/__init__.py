"""The analytics jobs, each over DataFrames and over a folder of line tables."""
