"""autolot: a Spark-native engine for used-car marketplace listing data.

The library turns archived marketplace pages and extracted listing items into a
clean, typed, deduplicated listing dataset, with fetch-log audits, run metrics,
market summaries, streaming ingest and a price model.  Every job is a
``DataFrame -> DataFrame`` transform built from Spark SQL expressions; Python
runs inside tasks only where Spark has no built-in (HTML parsing, Unicode NFC).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
