"""Operators for preparing text corpora at scale: cleaning, de-duplication,
tokenising, packing, sharding, archives and vector search. Each module holds
one operator with a general DataFrame interface plus the job that applies it
to a folder of Parquet tables."""
