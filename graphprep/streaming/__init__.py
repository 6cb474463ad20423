"""Structured Streaming versions of the index and count jobs.

Shard files land in a folder as Parquet files with the ``edge_lines`` layout
(``line_no``, ``line``, and ``file_name`` as a ``file_name=<name>`` partition
folder). Every job keeps a checkpoint, so a restarted query continues after
the last committed micro-batch. Results are written per micro-batch under the
batch id, through a staging folder that is renamed into place; a replayed
batch finds its folder and writes nothing, so no line is lost or repeated.
"""
