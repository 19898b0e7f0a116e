"""Prepare text corpora for training language models.

======================  ==========================================================================
``warc``, ``archive``   WARC records and a content-addressed archive that deduplicates payloads
``main_text``           Main content extraction (boilerplate removal) for web pages
``toxicity``            Nearest-neighbour toxicity scoring from labelled examples
``quality``             Quality scoring from the text and its site's reputation
``line_dedup``          Exact and fuzzy line-level deduplication
``simhash``             Near-duplicate document clustering
``decontamination``     Detection of overlap between documents and a benchmark
``pieces``              SentencePiece encoding and decoding
``sharding``            Deterministic shuffling into shards of equal row counts
``top_k``               Exact maximum inner product search
``lexical_search``      BM25 document retrieval for text queries
``spelling``            Clustering of rare spelling variants under similar frequent words
``language_model``      Text probability scoring with an interpolated n-gram model
======================  ==========================================================================

``queries`` applies each operator to the tables in a data directory. The rest of gatetally does not depend on this
subpackage.
"""
