"""Preparation of text corpora for language models: de-duplication,
decontamination, language and quality scoring, extraction and tokenisation."""
