"""Readers and writers for exports, logs, topics and stored tables."""
