"""Fits, forecasts and scores. Like the plans they take and give DataFrames, but they run jobs."""
