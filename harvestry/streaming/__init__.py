"""Structured Streaming jobs.

Each job reads a table folder as a file stream, keeps its state in a
versioned snapshot store below the shared folder, and commits one version per
micro-batch, numbered by batch id.  A batch replayed after a restart finds
its version already committed and does nothing, so output is neither lost nor
repeated.
"""
