"""DataFrame-to-DataFrame operators: validation, integrity, analytics, intake and feeds."""
