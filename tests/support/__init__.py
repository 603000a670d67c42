"""Test helpers: input builders and simple, unoptimized reference implementations."""
