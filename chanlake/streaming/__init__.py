"""Structured Streaming versions of the loads and running aggregates.

Sources are file streams of lake listings (``path``, ``modified``,
``content``) or of appended table files, read oldest first.  Loads run each
micro-batch through the batch load with a load id derived from the batch
id, so a micro-batch replayed after a restart finds its load committed and
adds nothing.  Running aggregates keep their state in the checkpoint and
write the complete result of each micro-batch as a new snapshot.  No
watermark is set anywhere: late files count at any age, as the daily batch
does, at the price of keeping every seen key in state.
"""
