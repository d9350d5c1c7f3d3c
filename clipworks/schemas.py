"""Declared schemas of every table the library reads or writes.

Types are declared, never inferred, so a CSV export and a Parquet copy of the same table
read to the same columns, and a malformed value becomes a null instead of a new type.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLIP_META = T.StructType(
    [
        T.StructField("slice_file_name", T.StringType(), False),
        T.StructField("fsID", T.LongType()),
        T.StructField("start", T.DoubleType()),
        T.StructField("end", T.DoubleType()),
        T.StructField("salience", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("classID", T.IntegerType()),
        T.StructField("class", T.StringType()),
    ]
)
CLIP_META_COLUMNS = [f.name for f in CLIP_META.fields]

CLIP_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("modification_time", T.TimestampType(), False),
    ]
)

CLIP_WAVES = T.StructType(
    [
        T.StructField("clip_id", T.StringType(), False),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("samples", T.ArrayType(T.FloatType())),
        T.StructField("error", T.StringType()),
    ]
)

FRAME_EMBEDDINGS = T.StructType(
    [
        T.StructField("clip_id", T.StringType(), False),
        T.StructField("frame_no", T.IntegerType(), False),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

CLIP_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType(), False),
        T.StructField("clip_id", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("model_version", T.StringType(), False),
        T.StructField("scored_at", T.TimestampType(), False),
        T.StructField("probs", T.ArrayType(T.DoubleType())),
    ]
)

AUDIO_PACKETS = T.StructType(
    [
        T.StructField("device_id", T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("pcm", T.ArrayType(T.ShortType())),
    ]
)

STREET_NOTES = T.StructType(
    [
        T.StructField("note_id", T.LongType(), False),
        T.StructField("device_id", T.StringType(), False),
        T.StructField("heard_from", T.TimestampType(), False),
        T.StructField("heard_to", T.TimestampType(), False),
        T.StructField("class", T.StringType()),
    ]
)

CLIP_AUDIO = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("content", T.BinaryType()),
    ]
)

TARGET_CLASSES = T.StructType(
    [
        T.StructField("class", T.StringType(), False),
        T.StructField("target_class_id", T.IntegerType(), False),
    ]
)

SOUND_ALERTS = T.StructType(
    [
        T.StructField("sound_class", T.StringType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("priority", T.StringType(), False),
        T.StructField("alert_message", T.StringType(), False),
        T.StructField("is_safety", T.BooleanType(), False),
    ]
)

TABLES = {
    "clip_meta": CLIP_META,
    "clip_files": CLIP_FILES,
    "clip_waves": CLIP_WAVES,
    "frame_embeddings": FRAME_EMBEDDINGS,
    "clip_scores": CLIP_SCORES,
    "audio_packets": AUDIO_PACKETS,
    "field_packets": AUDIO_PACKETS,
    "street_packets": AUDIO_PACKETS,
    "street_notes": STREET_NOTES,
    "clip_audio": CLIP_AUDIO,
    "target_classes": TARGET_CLASSES,
    "sound_alerts": SOUND_ALERTS,
}

# Error table shared by every check that drops rows: what failed, why, and the evidence.
FAILURES = T.StructType(
    [
        T.StructField("clip_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)
