"""tallyspark: commerce analytics on Spark.

Cleans raw order, customer and product extracts, models them twice (a
"marts" lineage and a "star" lineage with an incrementally loaded order
fact), computes daily revenue and customer lifetime value, answers metric
queries over semantic views, runs declarative data-quality checks and keeps
a streaming view of every order's current state.

Every model is a function from DataFrames to a DataFrame; nothing runs until
an action, so Catalyst plans each job as one query.
"""

__version__ = "0.1.0"
