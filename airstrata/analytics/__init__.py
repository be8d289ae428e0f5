"""Analytical queries over the data layers. Each function takes DataFrames and returns one.

The data can be heavily skewed by city, country or batch, so rows are aggregated before any window
function. Windows process one row per hour, run or country, never a group's raw rows.
"""
