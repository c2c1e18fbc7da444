"""Training-data operators: deduplication, decontamination, filtering, extraction, archiving and mixing of text."""
