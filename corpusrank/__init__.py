"""corpusrank: text and link analytics over large corpora, written as Spark DataFrame jobs.

The library counts n-grams, builds and serves a next-word language model, ranks documents for a term by
TF-IDF and ranks the nodes of a link graph by PageRank. Every operator is a function from DataFrames to
DataFrames made of built-in Spark expressions, so Catalyst plans, prunes and pushes filters down.

Subpackages:

- ``functions``: column expressions (tokenizers, cleaners, normalizers).
- ``operators``: DataFrame operators (n-grams, language model, model store, autocomplete, search, graph, books).
- ``sources``: text formats and versioned Parquet tables.
- ``plans``: end-to-end jobs over a folder of Parquet tables.
- ``streaming``: Structured Streaming jobs that keep counts, models and indexes current.
"""

__version__ = "0.1.0"
