"""Preparation of text corpora for language-model training: filters, deduplication,
decontamination, extraction, archives and mixing."""
