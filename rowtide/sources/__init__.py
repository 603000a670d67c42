"""Readers for topics, captured envelopes, source databases and the schema registry."""
