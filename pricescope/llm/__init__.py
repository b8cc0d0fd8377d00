"""Preparation of text corpora for language-model training: quality rules,
near-duplicate removal, language ID, mixing, packing, sharding, archives,
URL filters and vector search.  Each module holds one operator;
``queries`` applies them to whole tables."""
