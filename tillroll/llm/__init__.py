"""Training-data operators: filters, tokenizing, packing, near-duplicates, search and sharding.

Every operator takes and returns DataFrames.  `queries` holds ready-made jobs of
(spark, data_root) over the tables documents, labels, pages, embeddings and
conversations.
"""
