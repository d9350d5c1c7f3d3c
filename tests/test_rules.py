"""Edge cases of the operators on small rows built here (all values are made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clipworks.functions import signal as S
from clipworks.operators import corpus, quality, scoring, split
from clipworks.plans import cleaning, scores, splits
from clipworks.plans import corpus as corpus_jobs
from clipworks.schemas import CLIP_META
from clipworks.sources.sinks import EmptyResultError, write_table

META_COLS = [f.name for f in CLIP_META.fields]


def _clips(spark, rows):
    return spark.createDataFrame(rows, CLIP_META)


def test_adequacy_edges(spark):
    rows = []
    for cls, n in [("a", 100), ("b", 99), ("c", 50), ("d", 49)]:
        rows += [(f"{cls}{i}.wav", 1, 0.0, 1.0, 1, 1, 0, cls) for i in range(n)]
    out = {r["class"]: r["adequacy"] for r in corpus.class_distribution(_clips(spark, rows)).collect()}
    assert out == {"a": "Good", "b": "Limited", "c": "Limited", "d": "Poor"}


def test_sample_is_repeatable_and_bounded(spark):
    rows = [(f"x{i}.wav", i, 0.0, 1.0, 1, 1, 0, "siren") for i in range(12)]
    rows += [("y.wav", 99, 0.0, 1.0, 1, 1, 0, "horn")]
    df = _clips(spark, rows)
    first = sorted(r["slice_file_name"] for r in corpus.class_sample(df, 5, 42).collect())
    again = sorted(r["slice_file_name"] for r in corpus.class_sample(df, 5, 42).collect())
    other = sorted(r["slice_file_name"] for r in corpus.class_sample(df, 5, 7).collect())
    assert first == again
    assert len(first) == 6 and "y.wav" in first
    assert len(set(first)) == 6
    assert len(other) == 6


def test_repeated_rows_flag_all_but_one_copy(spark):
    row = ("r.wav", 1, 0.0, 1.0, 1, 1, 0, "siren")
    df = _clips(spark, [row, row, row, ("s.wav", 2, 0.0, 1.0, 1, 1, 0, "siren")])
    targets = spark.createDataFrame([("siren", 3)], "class string, target_class_id int")
    issues = corpus.metadata_issues(df, targets).where("issue = 'repeated'").collect()
    assert len(issues) == 2
    assert {r["value"] for r in issues} == {"r.wav"}


def test_metadata_rules(spark):
    rows = [
        ("a.wav", 1, 0.0, 1.0, 1, 1, 0, None),
        ("b.wav", 1, 0.0, 1.0, 1, None, 0, "siren"),
        ("c.wav", 1, 0.0, 1.0, 1, 11, 0, "siren"),
        ("d.wav", 1, None, 1.0, 1, 1, 0, "siren"),
        ("e.wav", 1, 2.0, 1.0, 1, 1, 0, "Siren"),
    ]
    targets = spark.createDataFrame([("siren", 3)], "class string, target_class_id int")
    got = {(r["slice_file_name"], r["issue"], r["value"]) for r in corpus.metadata_issues(_clips(spark, rows), targets).collect()}
    assert got == {
        ("a.wav", "null_class", None),
        ("b.wav", "null_fold", None),
        ("c.wav", "bad_fold", "11"),
        ("d.wav", "null_time", None),
        ("e.wav", "unknown_class", "Siren"),
        ("e.wav", "end_before_start", "1.0"),
    }


def _waves(spark, rows):
    return spark.createDataFrame(rows, "clip_id string, sample_rate int, samples array<float>, error string")


def test_quality_edges(spark):
    # Made-up waveforms: all zeros, a strict-threshold case, and three durations at rate 10.
    rows = [
        ("zeros", 10, [0.0] * 20, None),
        ("edge", 10, [1.0, 0.01] + [0.5] * 8, None),
        ("d050", 10, [0.5] * 5, None),
        ("d100", 10, [0.5] * 100, None),
        ("d049", 1000, [0.5] * 499, None),
    ]
    levels = {r["clip_id"]: r for r in quality.signal_levels(_waves(spark, rows)).collect()}
    assert levels["zeros"]["silence_ratio"] == 0.0 and levels["zeros"]["rms_energy"] == 0.0
    # 0.01 is the threshold itself (peak 1.0): strictly below is required, so it is not silent.
    assert levels["edge"]["silence_ratio"] == 0.0
    lim = quality.QualityLimits()
    assert lim.min_duration <= levels["d050"]["duration"] <= lim.max_duration
    assert levels["d100"]["duration"] == 10.0
    assert levels["d049"]["duration"] < lim.min_duration


def test_silence_flag_is_strict(spark):
    # 0.0234375 = 3/128 is exact in float32; a float32 "0.02" would widen to just below 0.02.
    rows = [("quiet", 10, [0.004] * 10, None), ("edge", 10, [0.0234375] + [0.0] * 99, None)]
    flags = {r["clip_id"]: r["is_silent"] for r in quality.silence_flags(_waves(spark, rows)).collect()}
    assert flags == {"quiet": True, "edge": False}


def test_pad_and_cut(spark):
    rows = [("short", 16000, [0.1] * 10, None), ("long", 16000, [0.2] * 60000, None)]
    out = {r["clip_id"]: r for r in quality.fixed_length_clips(_waves(spark, rows), 3.0).collect()}
    assert len(out["short"]["samples"]) == 48000 and out["short"]["padded"] and not out["short"]["cut"]
    assert out["short"]["samples"][10] == 0.0
    assert len(out["long"]["samples"]) == 48000 and out["long"]["cut"]


def test_peak_normalise_only_above_one(spark):
    df = spark.createDataFrame([([2.0, -1.0, 0.5],), ([0.5, -0.25],)], "samples array<float>")
    out = df.select(S.normalise_peak("samples", S.peak("samples")).alias("s")).collect()
    assert out[0]["s"] == [1.0, -0.5, 0.25]
    assert out[1]["s"] == [0.5, -0.25]


def test_weight_tiers(spark):
    # Shares 4 %, 5 %, 7.9 % and 8 % of 1000 training rows, the rest in one large class.
    sizes = {"a": 40, "b": 50, "c": 79, "d": 80, "e": 751}
    rows = [(k,) for k, n in sizes.items() for _ in range(n)]
    w = {r["class"]: r["multiplier"] for r in split.class_weights(spark.createDataFrame(rows, "class string")).collect()}
    assert w == {"a": 2.0, "b": 1.5, "c": 1.5, "d": 1.0, "e": 1.0}
    base = split.class_weights(spark.createDataFrame(rows, "class string"))
    assert abs(base.agg(F.sum(F.col("base_weight") * F.col("n"))).first()[0] - 1000) < 1e-6


def _split_input(spark, n, classes=3, folds=10):
    rows = [(f"clip{i}.wav", i, 0.0, 1.0, 1, i % folds + 1, 0, f"c{i % classes}") for i in range(n)]
    return _clips(spark, rows)


def test_split_sizes_match_published_totals(spark):
    df = _split_input(spark, 8183, classes=9)
    counts = {r["split"]: r["n"] for r in split.split_shares(split.stratified_split(df, META_COLS)).collect()}
    assert counts == {"train": 5728, "validation": 1636, "test": 819}


def test_split_quotas_repeatable_and_complete(spark):
    df = _split_input(spark, 997, classes=4, folds=7)
    a = split.stratified_split(df, META_COLS, buckets=16)
    b = split.stratified_split(df, META_COLS, buckets=16)
    ka = {(r["slice_file_name"], r["split"]) for r in a.collect()}
    kb = {(r["slice_file_name"], r["split"]) for r in b.collect()}
    assert ka == kb
    assert len(ka) == 997 and len({k for k, _ in ka}) == 997
    quotas = {(r["class"], r["fold"]): r for r in split.stratum_quotas(df, ["class", "fold"]).collect()}
    got = a.groupBy("class", "fold").agg(
        F.count_if(F.col("split") != "train").alias("out"), F.count_if(F.col("split") == "test").alias("last")
    ).collect()
    for r in got:
        q = quotas[(r["class"], r["fold"])]
        assert r["out"] == q["q_out"] and r["last"] == q["q_last"]
        exact = q["c"] * 300 / 997
        assert abs(q["q_out"] - exact) < 1.0 + 1e-9


def test_singleton_stratum_stays_in_train(spark):
    rows = [(f"m{i}.wav", i, 0.0, 1.0, 1, 1, 0, "many") for i in range(20)] + [("one.wav", 5, 0.0, 1.0, 1, 2, 0, "solo")]
    out = {r["slice_file_name"]: r["split"] for r in split.stratified_split(_clips(spark, rows), META_COLS).collect()}
    assert out["one.wav"] == "train"


def test_argmax_first_on_tie(spark):
    df = spark.createDataFrame([([0.2, 0.5, 0.5],)], "probs array<double>")
    idx, conf = scoring.argmax("probs")
    r = df.select(idx.alias("i"), conf.alias("c")).first()
    assert (r["i"], r["c"]) == (1, 0.5)


@pytest.mark.parametrize(
    "rf,nn,expected",
    [
        (("siren", 0.9), ("siren", 0.7), ("siren", 0.8, "both")),
        (("siren", 0.7), ("dog_bark", 0.6), ("siren", 0.7, "forest")),
        (("siren", 0.7), ("dog_bark", 0.7), ("dog_bark", 0.7, "network")),
    ],
)
def test_ensemble_rules(spark, rf, nn, expected):
    df = spark.createDataFrame([("c", rf[0], rf[1], nn[0], nn[1])], "clip_id string, rf_pred string, rf_conf double, nn_pred string, nn_conf double")
    r = scoring.ensemble(df).first()
    assert (r["sound_class"], round(r["confidence"], 9), r["agreement"]) == expected


def test_gate_and_alert_levels(spark):
    dets = spark.createDataFrame(
        [("a", "siren", 0.8), ("b", "drilling", 0.8), ("c", "siren", 0.79), ("d", "gun_shot", 0.6), ("e", "siren", 0.5999)],
        "clip_id string, sound_class string, confidence double",
    )
    alerts = spark.createDataFrame(
        [("siren", "Emergency siren", "high", "msg", True), ("drilling", "Power drill", "medium", "msg", False)],
        "sound_class string, label string, priority string, alert_message string, is_safety boolean",
    )
    kept = scoring.detections(dets.withColumn("agreement", F.lit("both")))
    graded = {r["clip_id"]: r for r in scoring.alert_levels(kept.drop("agreement"), alerts).collect()}
    assert set(graded) == {"a", "b", "c", "d"}
    assert [graded[k]["alert_level"] for k in "abcd"] == ["safety", "high", "low", "low"]
    assert graded["a"]["immediate"] and not graded["b"]["immediate"]
    assert (graded["d"]["label"], graded["d"]["priority"]) == ("other", "low")
    assert graded["c"]["confidence_text"] == "79.0%"


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_split_leakage_matches_the_split(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = splits.split_rows(spark, data_dir).collect()
    per = {}
    for r in rows:
        if r["fsID"] is not None:
            per.setdefault(r["fsID"], []).append(r["split"])
    want = {k: (len(v), len(set(v)), v.count("train"), v.count("validation"), v.count("test")) for k, v in per.items() if len(set(v)) > 1}
    got = {r["fsID"]: tuple(r)[1:] for r in splits.split_leakage(spark, data_dir).collect()}
    assert got == want


def test_other_tables_are_never_overwritten(spark, out_dir):
    rows = spark.range(3)
    write_table(rows, f"{out_dir}/numbers")
    with pytest.raises(Exception):
        write_table(rows.limit(1), f"{out_dir}/numbers")
    assert spark.read.parquet(f"{out_dir}/numbers").count() == 3


@pytest.mark.parametrize("which", ["data_dir", "odd_dir", "small_dir"])
def test_split_totals_follow_the_shares(spark, request, which):
    rows = splits.split_rows(spark, request.getfixturevalue(which)).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in rows}
    total = sum(counts.values())
    held_out = -(-3 * total // 10)
    test = -(-held_out // 3)
    assert (counts["train"], counts["validation"], counts["test"]) == (total - held_out, held_out - test, test)


def test_jobs_without_rows_fail_and_write_nothing(spark, data_dir, tmp_path):
    for name in ("clip_meta", "target_classes", "clip_files", "clip_waves", "clip_scores"):
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        (table.limit(0) if name in ("clip_meta", "clip_waves") else table).write.parquet(f"{tmp_path}/in/{name}.parquet")
    for job in (corpus_jobs.filter_target_clips, cleaning.clean_clips_job, scores.evaluate_stored_scores):
        for target in (None, f"{tmp_path}/out"):
            with pytest.raises(EmptyResultError):
                job(spark, f"{tmp_path}/in", output_dir=target)
    assert not (tmp_path / "out").exists()
