"""Entry points that read from paths, run a detector, write its output and report on it."""
