"""Operators that prepare text for training language models: placement into
shards, licence and personal-data scans, near-duplicate search, chat
formatting, page extraction, decontamination, packing and toxicity."""
