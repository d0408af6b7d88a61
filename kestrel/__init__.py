"""kestrel: Spark jobs for text streams, mailing-list archives and taxi-ride events.

The package is organised by role:

* ``functions``  - column expressions (tokenizer, sender address, grid cells, codecs)
* ``sources``    - readers for tables, raw archives, ride files and topic records
* ``operators``  - DataFrame -> DataFrame transforms shared by batch and stream jobs
* ``streaming``  - Structured Streaming jobs and the helpers that run them
* ``sinks``      - writers for tables, change logs and topics
* ``plans``      - end-to-end jobs ``job(spark, data_dir)`` that read the tables,
                   run the transforms, write their outputs and return the result
"""

__version__ = "0.1.0"
