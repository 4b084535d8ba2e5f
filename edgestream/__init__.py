"""edgestream: windowed property-graph analytics on Spark DataFrames.

Raw social records (JSON), bike-trip lines (CSV) and control messages are
decoded into timestamped graph edges, stamped with the control setting in
force, filtered by label, placed in sliding event-time windows, summarised
by label and rendered as JSON graph snapshots.  Every step is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch tables
and Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
