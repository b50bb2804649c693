"""Preparing text for training language models: cleaning, de-duplication,
scoring, masking, mixing, tokenising and vector search over document tables."""
