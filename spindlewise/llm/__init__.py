"""Preparing text corpora for language-model training: deduplication, decontamination,
filtering, scoring and tokenisation as Spark jobs."""
