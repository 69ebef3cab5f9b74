"""Structured Streaming forms of the loaders, the revenue and funnel views, the intake and the
feed processor. Every stream writes each micro-batch under its batch id with dynamic partition
overwrite and reads only earlier batches' output as state, so a replayed micro-batch after a
failure or restart reproduces exactly the same rows."""
