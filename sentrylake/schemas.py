"""Declared schemas for every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# Landed log objects: one row per object, body already decompressed.
LANDED_FILES = _s(("file_id", LongType()), ("path", StringType()),
                  ("modified_at", TimestampType()), ("body", StringType()))

# The stored security events as ingest wrote them (time is text).
EVENT_STORE = _s(("id", LongType()), ("event_time", StringType()),
                 ("source", StringType()), ("severity", StringType()),
                 ("event_type", StringType()), ("description", StringType()),
                 ("resource_arn", StringType()), ("account_id", StringType()),
                 ("region", StringType()), ("raw_json", StringType()),
                 ("anomaly_score", DoubleType()), ("processed", IntegerType()))

EVENT_STORE_COLUMNS = [f.name for f in EVENT_STORE.fields]

# Rows produced by ingest, before an id is assigned.
INGESTED_EVENT = _s(("event_time", TimestampType()), ("source", StringType()),
                    ("severity", StringType()), ("event_type", StringType()),
                    ("description", StringType()), ("resource_arn", StringType()),
                    ("account_id", StringType()), ("region", StringType()),
                    ("raw_json", StringType()))

REMEDIATION_RESPONSES = _s(("response_id", LongType()), ("incident_id", LongType()),
                           ("received_at", TimestampType()), ("response", StringType()))

REMEDIATION_COMMITS = _s(("commit_id", LongType()), ("response_id", LongType()), ("doc_id", LongType()))

CONFIG_DOCS = _s(("doc_id", LongType()), ("path", StringType()),
                 ("committed_at", TimestampType()), ("doc", StringType()))

RESOURCE_LINKS = _s(("link_id", LongType()), ("src_arn", StringType()),
                    ("src_kind", StringType()), ("link_type", StringType()),
                    ("dst_arn", StringType()), ("dst_kind", StringType()),
                    ("account_id", StringType()), ("observed_at", TimestampType()))

INCIDENT = _s(("id", LongType()), ("event_time", TimestampType()),
              ("source", StringType()), ("severity", StringType()),
              ("event_type", StringType()), ("description", StringType()),
              ("resource_arn", StringType()), ("risk_score", DoubleType()),
              ("anomaly_score", DoubleType()), ("raw_json", StringType()))

INCIDENT_COLUMNS = [f.name for f in INCIDENT.fields]

# Isolation-forest node table: one row per tree node.
IFOREST_NODES = StructType([
    StructField("tree_id", IntegerType(), False),
    StructField("node_id", IntegerType(), False),
    StructField("feature", IntegerType(), True),
    StructField("threshold", DoubleType(), True),
    StructField("left_id", IntegerType(), True),
    StructField("right_id", IntegerType(), True),
    StructField("depth", IntegerType(), False),
    StructField("n_samples", IntegerType(), False),
])

VIOLATION = _s(("doc_id", LongType()), ("rule_id", StringType()), ("msg", StringType()))

TICKET = StructType([
    StructField("incident_id", LongType(), True),
    StructField("project", _s(("key", StringType())), True),
    StructField("summary", StringType(), True),
    StructField("description", StringType(), True),
    StructField("issuetype", _s(("id", StringType())), True),
    StructField("priority", _s(("name", StringType())), True),
    StructField("labels", ArrayType(StringType()), True),
])

FILE_REPORT = _s(("kind", StringType()), ("file_id", LongType()), ("path", StringType()),
                 ("n_rows", LongType()), ("readable", BooleanType()))

TYPED_EVENT_STORE = _s(*[(f.name, TimestampType() if f.name == "event_time" else f.dataType)
                         for f in EVENT_STORE.fields], ("event_date", DateType()))
