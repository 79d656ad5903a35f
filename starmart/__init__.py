"""starmart: a Spark-native build of an e-commerce star schema and its analytics.

Raw marketplace exports (orders, order lines, customers, products, sellers and
postal-code coordinates) are landed in a raw zone, cleaned into Parquet (silver)
and modelled into two facts and three dimensions (gold).  Every step is a lazy
DataFrame function made of Spark built-ins; only the job functions touch storage.

Layout:
    sources/    reading and writing raw, silver and gold zones (CSV, Parquet, JDBC)
    functions/  column expressions (dates, money, text, geography)
    operators/  reusable DataFrame operators (projection, enrichment, ranking, graphs)
    plans/      table builders, the whole-star build and the analytics over it
    streaming/  Structured Streaming versions of the silver and gold loads
"""

__version__ = "0.1.0"
