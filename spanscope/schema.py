"""Schemas shared by every layer.

A stored span row has six scalar columns and an optional attribute string
``other`` (``k=v&k=v``, values percent-encoded).  The first six columns are the
row's identity: two rows equal in them are the same annotation.
"""

from pyspark.sql import types as T

IDENTITY = ["doc_id", "annot_set", "annot_type", "start_offset", "end_offset", "annot_id"]
STORED = IDENTITY + ["other"]

STORED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("annot_set", T.StringType()),
        T.StructField("annot_type", T.StringType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("annot_id", T.LongType()),
        T.StructField("other", T.StringType()),
    ]
)

TEXT_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("text", T.StringType())])

OUTCOME_SCHEMA = "doc_id string, stage string, status string, error string"

# Entity types of the annotation service, lower-cased as stored.
ENTITY_TYPES = ["gene", "disease", "chemical", "species", "cellline", "mutation"]

# Stage names of the ingestion audit, in pipeline order.
STAGES = ["fetch", "parse", "sentences"]

# Default set names of the three layers.
SECTION_SET = "section"
ENTITY_SET = "pubtator"
SENTENCE_SET = "scnlp"

# The anchor genes of the sample analyses: 672 is BRCA1 and 675 is BRCA2.
ANCHOR_IDS = ["672", "675"]

# BioC collection as parsed by from_xml: attributes carry a leading underscore,
# element text of an element with attributes is _VALUE.
BIOC_SCHEMA = """
document ARRAY<STRUCT<
  id: STRING,
  infon: ARRAY<STRUCT<_key: STRING, _VALUE: STRING>>,
  passage: ARRAY<STRUCT<
    infon: ARRAY<STRUCT<_key: STRING, _VALUE: STRING>>,
    offset: STRING,
    text: STRING,
    annotation: ARRAY<STRUCT<
      _id: STRING,
      infon: ARRAY<STRUCT<_key: STRING, _VALUE: STRING>>,
      location: ARRAY<STRUCT<_offset: STRING, _length: STRING>>,
      text: STRING>>>>>>,
_corrupt_record STRING
"""
