"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames. Text is handled in Arrow batches inside the
tasks; Spark partitions, joins and groups the work.
"""
