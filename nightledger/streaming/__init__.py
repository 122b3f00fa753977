"""Structured Streaming jobs over feed files arriving as whole units.

Every job applies each micro-batch in ``foreachBatch`` with writes that
replace the partitions the batch owns, so a batch replayed after a restart
(the checkpoint commits a batch only after its writes) replaces rather than
duplicates its output: the sinks are exactly-once.
"""
