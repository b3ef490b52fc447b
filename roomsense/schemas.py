"""Explicit schemas of the stored tables and of the shapes the operators produce.

Nothing is inferred: room codes such as ``1202`` must stay text, and readers of
CSV or JSON exports must not guess types from a sample.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DoubleType()
I = T.IntegerType()
L = T.LongType()

READINGS = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("time", TS),
        T.StructField("class", S),
        T.StructField("hub", S),
        T.StructField("node", S),
        T.StructField("id", S),
        T.StructField("data", T.MapType(S, S)),
    ]
)

READING_DUMP = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("time", S),
        T.StructField("class", S),
        T.StructField("hub", S),
        T.StructField("node", S),
        T.StructField("id", S),
        T.StructField("data", S),
    ]
)

VOTE = T.StructType(
    [
        T.StructField("category", S),
        T.StructField("score", I),
        T.StructField("reasonsList", T.ArrayType(S)),
        T.StructField("reasonsString", S),
    ]
)

SURVEYS = T.StructType(
    [
        T.StructField("survey_id", S),
        T.StructField("date", TS),
        T.StructField("duration", I),
        T.StructField("room", S),
        T.StructField("subjectId", S),
        T.StructField("projectId", S),
        T.StructField("votingTuple", T.ArrayType(VOTE)),
    ]
)

# The flat-vote export: every cell is text.
VOTE_EXPORT_COLUMNS = [
    "type",
    "id",
    "subjectId",
    "date",
    "duration",
    "room",
    "reasonsString",
    "category",
    "score",
    "reasonsList",
    "timestamp",
    "measure",
]
VOTE_EXPORT = T.StructType([T.StructField(c, S) for c in VOTE_EXPORT_COLUMNS])

SENSOR_MEASURES = T.StructType([T.StructField("sensor", S), T.StructField("measure", S)])
REASON_MEASURES = T.StructType(
    [T.StructField("reason", S), T.StructField("measure", S), T.StructField("polarity", S)]
)
VOTE_CATEGORIES = T.StructType(
    [
        T.StructField("category", S),
        T.StructField("statement", S),
        T.StructField("reason", S),
        T.StructField("polarity", S),
    ]
)

TABLE_SCHEMAS = {
    "readings": READINGS,
    "reading_dump": READING_DUMP,
    "surveys": SURVEYS,
    "vote_export": VOTE_EXPORT,
    "sensor_measures": SENSOR_MEASURES,
    "reason_measures": REASON_MEASURES,
    "vote_categories": VOTE_CATEGORIES,
}

FLAT_READINGS = T.StructType(
    [
        T.StructField("type", S),
        T.StructField("id", S),
        T.StructField("custom_id", S),
        T.StructField("time", TS),
        T.StructField("room", S),
        T.StructField("hub", S),
        T.StructField("node", S),
        T.StructField("sensor", S),
        T.StructField("value", D),
        T.StructField("timestamp", D),
        T.StructField("date", TS),
    ]
)

FLAT_VOTES = T.StructType(
    [
        T.StructField("type", S),
        T.StructField("id", I),
        T.StructField("survey_id", S),
        T.StructField("subjectId", S),
        T.StructField("date", TS),
        T.StructField("duration", I),
        T.StructField("room", S),
        T.StructField("reasonsString", S),
        T.StructField("category", S),
        T.StructField("score", I),
        T.StructField("reasonsList", T.ArrayType(S)),
        T.StructField("timestamp", D),
        T.StructField("measure", S),
    ]
)

STAT_COLUMNS = ["value_min", "value_mean", "value_max", "value_std", "value_count"]

MODEL_TABLE = T.StructType(
    [
        T.StructField("measure", S),
        T.StructField("accuracy", D),
        T.StructField("mse", D),
        T.StructField("features", T.ArrayType(S)),
        T.StructField("classes", T.ArrayType(I)),
        T.StructField("coef", T.ArrayType(T.ArrayType(D))),
        T.StructField("intercept", T.ArrayType(D)),
        T.StructField("n_iter", I),
        T.StructField("mean", T.ArrayType(D)),
        T.StructField("scale", T.ArrayType(D)),
        T.StructField("error", S),
        T.StructField("params", T.MapType(S, S)),
    ]
)
