"""Readers and writers: the message log, feed documents, keyed tables and file datasets."""
