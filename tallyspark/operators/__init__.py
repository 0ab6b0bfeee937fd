"""Models and operators: staging, the two lineages, checks, metrics and analyses.

Every function takes DataFrames and returns a DataFrame without running it.
"""
