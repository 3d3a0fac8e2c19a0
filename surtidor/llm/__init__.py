"""Jobs that prepare text corpora for language-model training: cleaning, deduplication, mixing, search."""
