"""nodestar: federated reporting and an audited star-schema warehouse on Spark.

Branch offices ("nodes") each keep the same six tables. nodestar queries them
as one while tracking where each row came from, loads them into a validated
star schema with dense surrogate keys, and computes the dashboard datasets.
"""

__version__ = "0.1.0"
