"""Readers and writers: event files, the broadcast schedule, exports and stored tables."""
