"""Structured Streaming jobs that keep results current while rows arrive.

Sources are folders where new Parquet files land; each job reads them with
the table's declared schema. Filters append to a Parquet file sink, which
is exactly-once through its checkpoint and commit log. De-duplication appends
each epoch's winners to a changelog and takes the lowest id per key on read. Monthly totals with distinct customers and
running vaccination totals, which streaming aggregation cannot express, are
merged per micro-batch into stored tables. Changelog folders and merges are
committed through the batch ledger of :mod:`tallyframe.plans.batches`, keyed
by stream and epoch, so a replayed epoch changes nothing and a restart resumes
where it stopped.

A stream's name is stored inside its checkpoint folder. A new checkpoint, also
one made afresh at an old path, is another stream: it may add to a maintained
table only with ``add_to_table=True``, and needs a sink folder of its own.
"""
