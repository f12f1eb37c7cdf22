"""Preparation of text corpora for training language models: sharding,
deduplication, filtering, archives and tokens, each as a Spark job."""
