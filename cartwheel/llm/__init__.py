"""Corpus preparation for language-model training, as Spark jobs over text, page and vector tables."""
