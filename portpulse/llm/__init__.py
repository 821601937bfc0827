"""Preparation of text corpora: filtering, de-duplication, mixing, encoding."""
