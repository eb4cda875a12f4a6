"""End-to-end jobs: each public job takes (spark, folder) and returns a DataFrame."""
