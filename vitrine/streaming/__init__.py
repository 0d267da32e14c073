"""Structured Streaming jobs over arriving captures.

Every job reads a folder of capture files as a stream, removes re-delivered
copies with a watermark-bounded ``dropDuplicates``, and writes through
``foreachBatch`` into a table partitioned by micro-batch id.  A replayed
micro-batch overwrites its own partition, and the stream's checkpoint records
which batches are done, so a restart neither loses nor repeats output.
Readers fold the per-batch partitions into the current result."""
