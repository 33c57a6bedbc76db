"""Preparing text corpora for language-model training: filtering, de-duplication, tagging, archiving and packing."""
