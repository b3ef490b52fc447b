"""roomsense: classroom sensor readings and comfort surveys, analysed with Spark.

Jobs live in ``roomsense.plans`` (batch) and ``roomsense.streaming``; each
takes ``(spark, base_dir)`` and returns a DataFrame. The operators they are
built from are in ``roomsense.operators``, ``roomsense.modeling``,
``roomsense.sources`` and ``roomsense.functions``.
"""

__version__ = "0.1.0"
