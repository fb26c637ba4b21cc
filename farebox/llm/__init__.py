"""Operations for preparing text corpora: cleaning, deduplication, scoring, tokenising.

Nothing else in the library imports this subpackage.  Every operator takes a
DataFrame and returns one; Python runs inside tasks on Arrow batches, and Spark
partitions, shuffles and aggregates the work.
"""
