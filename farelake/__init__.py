"""farelake: airfare analytics on Apache Spark.

Raw price documents become flat offers, a verified daily fare table per route,
holiday-enriched fares and a star schema; ticket quotes are validated and
judged against forecast prices, with a formula or with per-cabin MLlib models.
Every step is a DataFrame transformation that runs over all routes at once.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
