"""Batch operators over the log, clean events, feed documents and waveform packets."""
