"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (column names and
parameters) and the query that applies it to a folder of tables:

- ``decontaminate``: documents that contain benchmark items.
- ``language``: language identification by family, then within the family.
- ``toxicity``: toxicity scores on text restored from disguised spellings.
- ``chat``: conversations cut into token-budgeted training windows.
- ``token_files``: token ids in compressed binary files.
- ``mixing``: repetition rates that bring sources to target weights.
- ``lm_score``: n-gram language-model scores from a log-frequency Bloom filter.
- ``near_duplicates``: near-duplicate documents by weighted MinHash.
- ``embedding_duplicates``: near-duplicate vectors by sign hashing.
- ``secrets``: secrets found by patterns and by character statistics.
- ``prefix_trie``: which conversations begin alike, and what sharing that saves.
- ``warc``: web archives, rewritten so that every record can be read alone.
- ``search``: the documents that rank highest for each of a set of searches.

``text`` and ``components`` are shared helpers.
"""
