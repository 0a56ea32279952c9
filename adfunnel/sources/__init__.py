"""Readers and writers: the raw event table, the job dimension, the report table, messages."""
