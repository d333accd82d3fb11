"""starforge: star-schema warehouse building and OLAP on Spark DataFrames.

The library audits, cleanses and stages an operational sales database, loads a
star schema with stable surrogate keys, and answers sales reports and OLAP
queries. Every operator is a function from DataFrames to DataFrames, so Catalyst
plans the whole job and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
