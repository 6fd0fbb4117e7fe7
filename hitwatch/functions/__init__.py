"""Column expressions shared by the detectors. Nothing here reads, shuffles or writes."""
