"""Prepare text corpora for training language models.

``url_filter``       URL block and allow rules, propagated to aliases through redirects and canonical links
``language``         language identification: by family first, then with one-versus-one classifiers
``quality_rules``    weighted voting of heuristic rules, with accuracies learned without labels
``quality_ranker``   a quality score learned from preference pairs, thresholded at a corpus quantile
``simhash``          near-duplicate clustering by fingerprint distance, using ``pigeonring``
``minhash``          near-duplicate clustering by Jaccard similarity, using min-max hashing of ``shingle_sets``
``substrings``       exact deduplication of repeated passages, partitioned by ``super_kmers``
``decontamination``  detection of benchmark items inside documents, using ``containment``
``collocations``     top-scoring phrases per language, counted exactly over a ``prefix_free`` parse
``whitening``        embedding whitening to unit-variance components, using exact moments from ``bit_slices``
``packing``          length bucketing that minimizes padding, and batching under a token budget
``token_records``    token ids as checksummed binary records with an offset index
``sharding``         balanced, stable shard assignment through a permutation-filled lookup table
``queries``          each of the above with production parameters, run over one directory of tables

*Documents* are rows with a bigint ``doc_id`` and a string ``text``. A *word* is a run of characters
other than ASCII whitespace. In all modules, null text is treated as empty, invalid UTF-8 is replaced with U+FFFD
and texts are processed whole: task memory scales with the longest text, not with the size of the corpus.
"""
