"""tablecraft: DataFrame operators and pipelines for cleaning, checking and analysing
rental listings, a bookstore, a web shop, a passenger list and integer matrices.

Every operator is a plain function over Spark DataFrames; pipelines in
``tablecraft.plans`` bind them to tables and return lazy DataFrames.
"""

__version__ = "0.1.0"
