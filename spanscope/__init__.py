"""spanscope: positional queries over stand-off annotated text, on Spark.

Documents are plain texts; annotations are character spans over them (sections,
sentences, named entities) stored as Parquet rows. The package turns raw BioC XML
into those layers and answers questions such as "which cell lines share a
sentence with these genes?" with DataFrame operators that compose.

Modules:
    schema      stored span schema and identity columns
    tables      loading named tables and choosing a shared work folder
    functions   column expressions: property decoding, percent-encoding, text slices
    operators   span algebra, reports, text context, sentences, graphs, similarity
    sources     keys, fetches, BioC XML, caret files, the span store
    plans       end-to-end jobs, one function per report, taking (spark, data_dir)
    streaming   incremental versions of the ingestion and counting jobs
"""

__version__ = "0.1.0"
