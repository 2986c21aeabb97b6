"""Preparing text corpora for training language models, as Spark jobs over whole tables."""
