"""milpa: Spark-native analytics for sales transactions, crop-yield models and multispectral scenes.

The library is a set of ``DataFrame -> DataFrame`` operators (``milpa.operators``), readers and
writers (``milpa.sources``), column helpers (``milpa.functions``), whole jobs over a folder of
tables (``milpa.plans``) and Structured Streaming jobs (``milpa.streaming``).
"""

__version__ = "0.1.0"
