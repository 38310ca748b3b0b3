"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Text enters Python only inside Spark
tasks, as Arrow batches cut into blocks of bounded size (`spans.blocks`); what has
to meet across documents (hashes, counts, links) is shuffled by Spark.
"""
