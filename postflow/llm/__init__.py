"""Preparation of text corpora for language-model training: filtering, de-duplication,
decontamination, extraction, packing and binary token files."""
