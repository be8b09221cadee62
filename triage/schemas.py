"""Declared schemas of the raw inputs and the fixed model tables."""

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("original", T.StringType()),
    T.StructField("genre", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("categories", T.StringType()),
])

ARRIVALS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("message", T.StringType()),
])

LEXICON = T.StructType([T.StructField("lemma", T.StringType())])

LEMMA_EXCEPTIONS = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

LABEL_WEIGHTS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])

MESSAGE_COLUMNS = ["id", "message", "original", "genre"]
