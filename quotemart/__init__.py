"""A PySpark warehouse for end-of-day stock-exchange quotes.

Loads zipped fixed-width quote files into a staging table and builds a star schema with validated
keys from it. Reports, audits and market analytics query both layers.
"""

__version__ = "0.1.0"
