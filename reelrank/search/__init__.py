"""Top-k similarity search between two tables of vectors.

Spark partitions the work into tiles of bounded size (``tiles``). Each tile is scored with a single
matrix product (``measures``), and tasks emit only each query's top matches (``selection`` for
broadcast items, ``shortlists`` for larger item sets). The indexes differ in which tiles a query
probes: all that could contain a top match (``exact``), those of nearby clusters (``clustered``),
or those of its hash buckets (``projections``).
"""
