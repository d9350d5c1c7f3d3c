"""Metadata repair on rows made up for the test."""

from __future__ import annotations

from clipworks.operators.repair import repaired_metadata, unusable

TARGETS = ["air_conditioner", "car_horn", "children_playing", "dog_bark", "drilling", "engine_idling", "jackhammer", "siren", "street_music"]
HUGE = "9" * 30


def test_evidence_must_agree(spark):
    rows = [
        ("100-3-0-1.wav", None, None, "dgo_bark", 2),  # mistyped class, the name tells
        ("101-3-0-1.wav", 101, 8, "dog_bark", 1),  # contradicts itself
        ("102-6-0-0.wav", 102, 6, "gun_shot", 1),  # no target class
        ("street.wav", 7, None, "siren", 4), ("street.wav", 7, 8, None, 5), ("street.wav", 7, 8, None, 5),
        ("other.wav", 7, None, None, None), ("other.wav", 8, None, None, None),
        ("103-12-0.wav", None, None, None, None),
        (f"{HUGE}-3-0.wav", None, None, None, 3),
    ]
    meta = spark.createDataFrame(rows, "slice_file_name string, fsID long, classID int, class string, fold int")
    paths = [
        "audio/fold3/100-3-0-1.wav", "audio/fold12/100-3-0-1.wav", "audio/fold1/101-3-0-1.wav", "audio/fold1/102-6-0-0.wav",
        "audio/fold1/street.wav", "audio/fold5/street.wav", "audio/fold4/street.wav", "audio/fold04/other.wav", f"audio/fold{HUGE}/other.wav",
        f"audio/fold-2/{HUGE}-3-0.wav",
    ]
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    targets = spark.createDataFrame([(c,) for c in TARGETS], "class string")
    found = repaired_metadata(meta, files, targets, meta.where("class = 'siren'"))
    got = {r["slice_file_name"]: tuple(r)[1:] for r in found.collect()}
    assert got == {
        "100-3-0-1.wav": (100, 3, "dog_bark", "audio/fold3/100-3-0-1.wav", True, False),
        "101-3-0-1.wav": (101, None, None, "audio/fold1/101-3-0-1.wav", False, False),
        "102-6-0-0.wav": (102, 6, "gun_shot", "audio/fold1/102-6-0-0.wav", False, False),
        "street.wav": (7, 8, "siren", "audio/fold4/street.wav", True, True),
        "other.wav": (None, None, None, None, False, False),
        "103-12-0.wav": (103, None, None, None, False, False),
        f"{HUGE}-3-0.wav": (None, 3, "dog_bark", f"audio/fold-2/{HUGE}-3-0.wav", True, False),
    }
    reasons = {r["slice_file_name"]: r["reason"] for r in unusable(found).collect()}
    assert reasons["102-6-0-0.wav"] == "not a target class" and reasons["other.wav"].endswith("no file") and len(reasons) == 4
