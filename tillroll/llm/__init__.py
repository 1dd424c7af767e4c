"""Corpus preparation for language-model training, each operator on whole texts at cluster scale."""
