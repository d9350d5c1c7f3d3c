"""Settings of the live detector, read from their JSON document."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from clipworks.operators.windows import WindowLayout
from clipworks.sources.audio import read_live_settings


@dataclass(frozen=True)
class LiveSettings:
    """Seconds of a window and of its overlap with the next, loudness limits and confidence thresholds."""

    sample_rate: int = 16000
    frames_per_buffer: int = 1024
    chunk_duration: float = 3.0
    overlap_duration: float = 1.0
    confidence_threshold: float = 0.6
    alert_threshold: float = 0.8
    silence_threshold: float = 0.01
    min_audio_energy: float = 0.005
    silence_report_interval: int = 10

    @property
    def layout(self) -> WindowLayout:
        hop = round((self.chunk_duration - self.overlap_duration) * self.sample_rate)
        return WindowLayout(round(self.chunk_duration * self.sample_rate), hop, 0, self.frames_per_buffer, self.sample_rate)


def load_settings(spark: SparkSession, path: str) -> LiveSettings:
    """The settings that the document at ``path`` names; others keep their defaults."""
    sections = read_live_settings(spark, path).select("audio_settings.*", "detection_settings.*").first().asDict()
    return LiveSettings(**{name: sections[name] for name in LiveSettings.__dataclass_fields__ if sections.get(name) is not None})
