"""Preparing text corpora for language-model training: language, duplicates, toxicity,
main text of web pages, quality rules, mixing, chat formatting and tokens."""
