"""tillroll: retail ERP analytics and item-to-item recommendations on Spark.

The package turns a flat order-line export into a star schema, keeps the
store tables current from keyed change streams, builds summary marts and
dashboard reports, trains an item-to-item cosine recommender from shopping
baskets and scores sales with it.  Every job is a DataFrame plan, so Spark
partitions and shuffles the work across a cluster.

Layout:
    functions/  column expressions shared by the jobs (text, numbers, calendar)
    sources/    readers and writers: tables, the feed CSV, change messages
    operators/  DataFrame-in, DataFrame-out building blocks
    plans/      jobs of (spark, data_root) that read tables and return results
    streaming/  Structured Streaming jobs over the change topics
"""

__version__ = "0.1.0"
