"""Batch jobs that load, repair and maintain stored tables and topics."""
