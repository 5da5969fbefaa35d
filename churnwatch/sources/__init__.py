"""Readers and writers of account, score and model tables."""
