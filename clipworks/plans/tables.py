"""Lazy access to the corpus tables of one data folder, shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clipworks.sources.tables import read_table


class Corpus:
    """The tables of one data folder; each property is a lazy scan with the declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def clip_meta(self) -> DataFrame:
        return self.table("clip_meta")

    @cached_property
    def clip_files(self) -> DataFrame:
        return self.table("clip_files")

    @cached_property
    def clip_waves(self) -> DataFrame:
        return self.table("clip_waves")

    @cached_property
    def frame_embeddings(self) -> DataFrame:
        return self.table("frame_embeddings")

    @cached_property
    def clip_scores(self) -> DataFrame:
        return self.table("clip_scores")

    @cached_property
    def audio_packets(self) -> DataFrame:
        return self.table("audio_packets")

    @cached_property
    def field_packets(self) -> DataFrame:
        return self.table("field_packets")

    @cached_property
    def clip_audio(self) -> DataFrame:
        return self.table("clip_audio")

    @cached_property
    def target_classes(self) -> DataFrame:
        return self.table("target_classes")

    @cached_property
    def sound_alerts(self) -> DataFrame:
        return self.table("sound_alerts")
