"""Churn prediction and retention planning on Apache Spark.

Given a table of sales lines and the sales team's rating of each client, the library helps choose
a churn threshold, predicts which clients will churn, and selects the clients to contact within
a budget.
"""

__version__ = "0.1.0"
