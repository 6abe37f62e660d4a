"""daybook: archive message streams by day and topic on Spark, and read archives back.

The archiver reads a topic from a broker or a message table, decodes each
payload to text, files it under its day and topic, resumes from a checkpoint
after any stop, and sets aside what it cannot store. Alongside it are batch
jobs that backfill, merge, deduplicate, compact, export and check archives,
and reports over the message log and consumer-group commits.

Subpackages:

* ``sources``: message tables, broker topics, topic selection, read positions.
* ``functions``: column expressions for decoding, days and file names.
* ``operators``: DataFrame transforms and archive reads and writes.
* ``streaming``: the continuous archiver and running tables.
* ``plans``: ready-made jobs over a folder of input tables.
"""

__version__ = "0.1.0"
