"""Preparation of text corpora for language-model training: deduplication,
language identification, quality rules, tokenisation and source mixing."""
