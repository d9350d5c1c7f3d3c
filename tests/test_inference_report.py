"""Frame-embedding inference with a network defined here, and the clip report's rankings."""

from __future__ import annotations

import math
import wave

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clipworks.operators import inference
from clipworks.operators.models import ForestSettings, NetworkSettings
from clipworks.operators.quality import fixed_length_clips, resampled_clips
from clipworks.plans import embeddings, reports, splits
from clipworks.plans.features import handcrafted_features
from clipworks.plans.tables import Corpus


def _summary_loader():
    """Loader of a made-up network: three frames, each described by its mean, largest and smallest sample.

    Built inside a function so that it travels to the Python workers by value.
    """

    def load():
        def network(x: np.ndarray) -> np.ndarray:
            if len(x) < 3:
                raise ValueError("too short")
            return np.array([[p.mean(), p.max(), p.min()] for p in np.array_split(x, 3)])

        return network

    return load


_load_summary_network = _summary_loader()


def test_frame_embeddings_follow_the_network(spark):
    rows = [("a", [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]), ("b", [1.0, -1.0, 0.5]), ("short", [0.5]), ("none", None)]
    clips = spark.createDataFrame(rows, "clip_id string, samples array<float>")
    got = {(r["clip_id"], r["frame_no"]): r["embedding"] for r in inference.frame_embeddings(clips, _load_summary_network).collect()}
    assert {c for c, _ in got} == {"a", "b"}
    for clip, samples in rows[:2]:
        want = _load_summary_network()(np.asarray(samples, dtype=np.float32))
        for i, vec in enumerate(want):
            assert np.allclose(got[(clip, i)], vec, atol=1e-7)


def test_inference_job_feeds_fixed_clips(spark, data_dir):
    seen = embeddings.frame_embedding_inference(spark, data_dir, _load_summary_network)
    waves = Corpus(spark, data_dir).clip_waves.where(F.size("samples") > 0)
    fixed = {r["clip_id"]: r["samples"] for r in fixed_length_clips(resampled_clips(waves, 16000, 3.0), 3.0).collect()}
    got = {}
    for r in seen.collect():
        got.setdefault(r["clip_id"], {})[r["frame_no"]] = r["embedding"]
    assert set(got) == set(fixed)
    for clip, frames in got.items():
        assert len(fixed[clip]) == 48000 and sorted(frames) == [0, 1, 2]
        want = _load_summary_network()(np.asarray(fixed[clip], dtype=np.float32))
        assert np.allclose([frames[i] for i in range(3)], want, atol=1e-6)


def test_clip_report_rankings(spark, data_dir, tmp_path):
    models = reports.fit_clip_models(
        spark, data_dir, forest=ForestSettings(num_trees=20, max_depth=6), network=NetworkSettings(max_rounds=3, patience=2)
    )
    assert len(models.classes) == 9 and list(models.classes) == sorted(models.classes)
    rows = reports.single_clip_report(spark, data_dir, models=models).collect()
    assert rows
    for r in rows:
        for prefix in ("forest", "network"):
            ranked = r[f"{prefix}_ranking"]
            probs = [p["prob"] for p in ranked]
            assert sorted(p["class"] for p in ranked) == sorted(models.classes)
            assert probs == sorted(probs, reverse=True) and math.isclose(sum(probs), 1.0, rel_tol=1e-6)
            assert (r[f"{prefix}_class"], r[f"{prefix}_confidence"]) == (ranked[0]["class"], ranked[0]["prob"])
        v = np.asarray(r["features"], dtype=np.float64)
        assert math.isclose(r["rms_energy"], math.sqrt(v[0] ** 2 + v[1] ** 2), rel_tol=1e-6)
        assert r["is_silent"] == (r["rms_energy"] < 0.005 and r["max_amplitude"] < 0.02)
    one = rows[0]["clip_id"]
    single = reports.single_clip_report(spark, data_dir, [one], models=models).collect()
    assert [r["clip_id"] for r in single] == [one]
    assert single[0]["forest_ranking"] == rows[0]["forest_ranking"]

    folder = tmp_path / "wavs"
    folder.mkdir()
    tone = (0.3 * np.sin(2 * math.pi * 440 * np.arange(8000) / 4000) * 32767).astype("<i2")
    with wave.open(str(folder / "tone.wav"), "wb") as w:  # a made-up test tone
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(4000)
        w.writeframes(tone.tobytes())
    (folder / "broken.wav").write_bytes(b"made-up bytes, not audio")
    on_disk = reports.file_report(spark, str(folder), models).collect()
    assert [r["clip_id"] for r in on_disk] == ["tone.wav"]
    same = spark.createDataFrame([("tone.wav", 4000, (tone / 32768.0).astype(np.float32).tolist(), None)], "clip_id string, sample_rate int, samples array<float>, error string")
    direct = reports.clip_report(handcrafted_features(same), models).first()
    assert on_disk[0]["features"] == direct["features"] and on_disk[0]["forest_ranking"] == direct["forest_ranking"]

    stored = reports.save_clip_models(models, str(tmp_path / "models"))
    again = reports.load_first([str(tmp_path / "missing"), stored])
    assert again.classes == models.classes
    reloaded = {r["clip_id"]: r for r in reports.single_clip_report(spark, data_dir, models=again).collect()}
    for r in rows:
        assert reloaded[r["clip_id"]]["forest_ranking"] == r["forest_ranking"]
        assert np.allclose([p["prob"] for p in reloaded[r["clip_id"]]["network_ranking"]], [p["prob"] for p in r["network_ranking"]])



def test_handcrafted_accuracy_counts_agree_with_the_report(spark, data_dir):
    models = reports.fit_clip_models(
        spark, data_dir, forest=ForestSettings(num_trees=10, max_depth=5), network=NetworkSettings(max_rounds=2, patience=1)
    )
    acc = {(r["split"], r["model"]): r for r in reports.handcrafted_model_accuracy(spark, data_dir, models).collect()}
    rows = {r["clip_id"]: r for r in reports.single_clip_report(spark, data_dir, models=models).collect()}
    split = splits.split_rows(spark, data_dir).groupBy("slice_file_name").agg(F.min("class").alias("c"), F.min("split").alias("s")).collect()
    want = {}
    for r in split:
        if r["slice_file_name"] in rows:
            for model in ("forest", "network"):
                n, k = want.get((r["s"], model), (0, 0))
                want[(r["s"], model)] = (n + 1, k + int(rows[r["slice_file_name"]][f"{model}_class"] == r["c"]))
    assert {k: (v["n"], v["correct"]) for k, v in acc.items()} == want
    assert all(math.isclose(v["accuracy"], v["correct"] / v["n"]) for v in acc.values())


def test_frame_vectors_are_handed_back_in_small_parts():
    embed = inference.clip_embedding_udf(lambda: lambda clip: clip[:4].reshape(2, 2), 16000.0, 3.0)
    batch = (pd.Series([np.ones(200, np.float32)] * 20), pd.Series([4000] * 20))
    assert [len(part) for part in embed.func(iter([batch]))] == [16, 4]
