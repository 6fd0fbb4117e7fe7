"""DataFrame transformations: detectors and their shared skew-handling utilities."""
