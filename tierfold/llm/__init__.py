"""Prepare text corpora for language-model training: filter, deduplicate, score, mix and store.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is
treated as empty, and words are split on ASCII whitespace. Texts are never truncated, empty input
produces an empty result with the usual schema, and results are independent of row order and
partitioning. Whitening and nearest-neighbour search take an integer ``vec_id`` and an
``embedding`` column instead.
"""
