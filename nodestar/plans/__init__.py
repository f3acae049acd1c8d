"""Jobs: federated reports, warehouse load, dashboard datasets and checks.

Every job takes ``(spark, root)`` where ``root`` is a folder of node tables
(or a ``NodeStore``) and returns a lazy DataFrame.
"""
