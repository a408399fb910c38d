"""landfall: a catalog-driven loader and auditor for raw file deliveries, built on Spark.

Catalog tables describe each feed (format, separator, header and footer lines, typed columns).
Delivery requests point at directories of landed files. The library reads those files as
DataFrames, types them by the catalog, writes partitioned Parquet tables, measures and
reconciles every load, decodes mainframe (EBCDIC) records by COBOL copybooks and lands spooled
text files through Structured Streaming.

Subpackages:

* ``functions``  column expressions: text normalisation, typed casts, EBCDIC codecs
* ``sources``    readers over the landing zone: tables, delimited and fixed-width rows, XML,
                 mainframe records
* ``operators``  DataFrame-in, DataFrame-out building blocks: catalog resolution, request
                 ledgers, measurements and checks
* ``plans``      end-to-end jobs that write: curated tables, loads, validation, full cycles
* ``streaming``  spool-directory landing with Structured Streaming
"""

__version__ = "0.1.0"
