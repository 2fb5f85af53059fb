"""Preparing text corpora for language-model training: scoring, filtering, deduplication,
mixing, sharding, archiving and packing, each as a Spark job over whole tables."""
