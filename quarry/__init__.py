"""quarry: Spark-native analytics over orders, web logs, retail, text, graphs and models.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
DataFrame, SQL, Structured Streaming and ML APIs, so Catalyst plans, prunes and
pushes down the work.  ``quarry.plans`` binds the operators to concrete tables.
"""

__version__ = "0.1.0"
