"""Jobs that turn crawled text into language-model training data.

Each module holds one operator with a general interface and a thin job
``job(spark, data_dir) -> DataFrame`` that applies it to a whole table:
language identification, quality classification, HTML extraction, personal
data surrogates, near-duplicate removal for texts and embeddings, nearest
neighbours, source mixing, sharding and sequence packing.
"""
