"""Operators that prepare text for training language models: token counts,
quality rules, language identification, secret scans, BPE encoding, main-text
extraction, a quality classifier, sharding, near-duplicate joins, benchmark
decontamination, a Merkle manifest and an audit of filters."""
