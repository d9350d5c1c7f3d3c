"""Windows at exact samples, the settings document, one model for clips and windows, and folds that share no recording.

Packets, clips and the audio network are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from clipworks.operators.models import ForestSettings, NetworkSettings
from clipworks.operators.sound_models import SoundEmbedder, fit_sound_model
from clipworks.operators.windows import WindowLayout, cut_windows
from clipworks.plans.detector import detect_sounds, judge_by_notes
from clipworks.schemas import AUDIO_PACKETS, SOUND_ALERTS
from clipworks.sources.settings import LiveSettings, load_settings

START = dt.datetime(2026, 5, 4, 8)
TONES = {"car_horn": 440.0, "dog_bark": 900.0, "siren": 1500.0}
LENGTH = 4800


def network():
    """Loader of a made-up network: the share of each of 24 bands in the spectrum, over two frames."""

    def embed(clips: np.ndarray) -> np.ndarray:
        embed.calls += 1
        power = np.abs(np.fft.rfft(clips.reshape(len(clips), 2, -1)))[:, :, :600]
        bands = power.reshape(len(clips), 2, 24, -1).sum(axis=3)
        return bands / np.maximum(bands.sum(axis=2, keepdims=True), 1e-9)

    embed.calls = 0
    return embed


def tone(name: str, size: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return 0.4 * np.sin(2 * np.pi * (TONES[name] + rng.normal(0, 3)) * np.arange(size) / 16000 + rng.uniform(0, 6)) + rng.normal(0, 0.01, size)


def packets_of(samples: np.ndarray, device: str = "mic", first: int = 0) -> list[tuple]:
    whole = (samples * 32767).astype(int)
    return [
        (device, first + k, START + dt.timedelta(milliseconds=64 * (first + k)), START + dt.timedelta(milliseconds=64 * (first + k) + 500), whole[1024 * k : 1024 * k + 1024].tolist())
        for k in range(len(whole) // 1024)
    ]


@pytest.fixture(scope="module")
def importable(spark):
    """The networks below, where the tasks run."""
    spark.sparkContext.addPyFile(__file__)


@pytest.fixture(scope="module")
def sound_model(spark, importable):
    rows = [(f"{name}-{k}", name, tone(name, LENGTH, 7 * k + len(name)).tolist()) for name in TONES for k in range(20)]
    clips = spark.createDataFrame(rows, "clip_id string, class string, samples array<float>")
    embedder = SoundEmbedder(network="test_sound_models:network", length=LENGTH)
    return fit_sound_model(clips, embedder, ForestSettings(num_trees=30), NetworkSettings(hidden=(16,), iterations_per_round=50, max_rounds=5, patience=2))


def test_windows_begin_inside_packets(spark):
    rng = np.random.default_rng(3)
    signal = rng.uniform(-0.9, 0.9, 1024 * 80)
    rows = packets_of(signal)
    late_copy = (*rows[5][:3], START + dt.timedelta(minutes=9), [0] * 1024)
    packets = spark.createDataFrame([*rows[:40], *rows[41:60], (*rows[60][:4], None), *rows[61:], late_copy], AUDIO_PACKETS).repartition(3)
    whole = ((signal * 32767).astype(int) / 32768).astype(np.float32)
    for layout in (WindowLayout(3000, 1700), WindowLayout(1024, 1024), WindowLayout(5000, 777, 128), WindowLayout(100, 1500)):
        expected = {}
        for k in range(len(whole)):
            begin = layout.first + k * layout.hop
            if begin + layout.length > len(whole):
                break
            if not {40, 60} & set(range(begin // 1024, (begin + layout.length - 1) // 1024 + 1)):
                expected[k] = begin
        found = {r["window_no"]: r for r in cut_windows(packets, layout).collect()}
        assert found.keys() == expected.keys()
        for k, begin in expected.items():
            own = whole[begin : begin + layout.length]
            assert np.array_equal(np.array(found[k]["samples"], np.float32), own)
            assert abs(found[k]["rms"] - np.sqrt(np.mean(own.astype(float) ** 2))) < 1e-12
            assert found[k]["window_start"] == START + dt.timedelta(microseconds=begin * 1_000_000 // 16000)
    assert cut_windows(packets.limit(0)).count() == 0


def test_settings_document(spark, out_dir):
    path = f"{out_dir}/settings.json"
    with open(path, "w") as out:
        json.dump({"live": {"audio_settings": {"sample_rate": 8000, "overlap_duration": 0.5, "channels": 1}, "detection_settings": {"alert_threshold": 0.9}}}, out)
    found = load_settings(spark, path)
    assert found == LiveSettings(sample_rate=8000, overlap_duration=0.5, alert_threshold=0.9)
    assert (found.layout.length, found.layout.hop) == (24000, 20000)


def test_saved_model_hears_clips_and_windows_alike(spark, sound_model, out_dir):
    sound_model.write().save(f"{out_dir}/model")
    loaded = PipelineModel.load(f"{out_dir}/model")
    parts = [tone("siren", 16384, 1), np.zeros(16384), tone("dog_bark", 16384, 2), tone("car_horn", 16384, 3)]
    packets = spark.createDataFrame(packets_of(np.concatenate(parts)), AUDIO_PACKETS)
    alerts = spark.createDataFrame([("siren", "SIREN", "high", "made-up warning", True)], SOUND_ALERTS)
    settings = LiveSettings(chunk_duration=0.3, overlap_duration=0.1, silence_report_interval=2)
    found = {r["window_no"]: r for r in detect_sounds(packets, loaded, alerts, settings, f"{out_dir}/run").collect()}
    assert [found[k]["sound_class"] for k in (0, 2, 11, 13, 16, 18)] == ["siren", "siren", "dog_bark", "dog_bark", "car_horn", "car_horn"]
    silent = [k for k in found if not found[k]["scored"]]
    assert sorted(silent) == [6, 7, 8]
    assert [found[k]["silent_run"] for k in (5, 6, 7, 8, 9)] == [0, 1, 2, 3, 0] and [k for k in sorted(found) if found[k]["silence_notice"]] == [7]
    assert found[7]["sound_class"] is None and found[0]["alert_message"] == "made-up warning" and found[12]["alert_message"] is None
    written = spark.read.parquet(f"{out_dir}/run/alerts")
    assert {r["sound_class"] for r in written.collect()} == {"siren"}
    strict = detect_sounds(packets, loaded, alerts, LiveSettings(chunk_duration=0.3, overlap_duration=0.2, confidence_threshold=1.01))
    assert strict.count() > len(found) and strict.where("sound_class IS NOT NULL").count() == 0


def test_notes_meet_their_windows(spark, sound_model, out_dir):
    packets = spark.createDataFrame(packets_of(np.concatenate([tone("siren", 65536, 1), tone("dog_bark", 65536, 2)])), AUDIO_PACKETS)
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    notes = spark.createDataFrame([(1, "mic", at(0), at(4), "siren"), (2, "mic", at(4), at(8), "siren"), (3, "mic", at(5), at(7), "cat"), (4, "other", at(0), at(4), "siren")], "note_id long, device_id string, heard_from timestamp, heard_to timestamp, class string")
    alerts = spark.createDataFrame([("siren", "S", "high", "w", True), ("dog_bark", "D", "high", "w", True)], SOUND_ALERTS)
    targets = spark.createDataFrame([(name, 1) for name in TONES], "class string, target_class_id int")
    found = {r["note_id"]: r for r in judge_by_notes(packets, notes, sound_model, targets, alerts, LiveSettings(chunk_duration=0.3, overlap_duration=0.1), out_dir).collect()}
    assert found.keys() == {1, 2, 4}
    assert (found[1]["heard"], found[1]["right"], found[1]["windows"]) == ("siren", True, 19) and found[1]["alert_after"] == 0.3
    assert (found[2]["heard"], found[2]["right"]) == ("dog_bark", False)
    assert (found[4]["windows"], found[4]["heard"], found[4]["right"], found[4]["alert_after"]) == (0, None, False, None)
    assert {r["sound_class"] for r in spark.read.parquet(f"{out_dir}/false_alarms").collect()} == {"dog_bark"}


def test_one_call_of_the_network_serves_many_clips(spark, importable):
    clips = spark.createDataFrame([(k, tone("siren", LENGTH, k).tolist()) for k in range(50)], "k int, samples array<float>").coalesce(1)
    embedder = SoundEmbedder(network="test_sound_models:counted", length=LENGTH, batch=32)
    calls = [r["features"][0] for r in embedder.transform(clips).collect()]
    assert max(calls) < 10 and len(calls) == 50


def counted():
    """Loader of a network whose vectors tell how often it was called."""
    inner = network()

    def embed(clips: np.ndarray) -> np.ndarray:
        inner(clips)
        return np.full((len(clips), 1, 1), inner.calls)

    return embed
