"""Structured Streaming versions of the sales jobs.

Raw order lines are read as a file stream; each micro-batch is cleaned with
the same column expressions as the batch silver model.  Sinks are
exactly-once: append jobs use the file sink (its commit log ties output to
checkpointed offsets), and aggregate jobs write each micro-batch's updated
groups into a partition named after the batch id, replaced on replay.
"""
