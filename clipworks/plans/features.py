"""Signal-feature jobs over decoded clips: framed energy, zero crossings, spectral centroid,
roll-off and bandwidth (2048-sample frames, hop 512, centred), the whole-clip peak frequency,
cepstral coefficients, spectral contrast, chroma and the 196-wide hand-made feature vector.
``*_SQL`` constants state the framed-energy and zero-crossing results for the DuckDB checks;
the spectral ones are checked against a direct DFT in the tests.

Every job is a projection of the waveform scan: each clip's per-frame values are computed
where its row is read, and only per-clip summaries leave the task (no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipworks.functions import spectral as SP
from clipworks.functions import timbre as TB
from clipworks.plans.tables import Corpus


def frame_feature_table(waves: DataFrame) -> DataFrame:
    """Per non-empty clip: its per-frame feature arrays (RMS, ZCR, centroid, roll-off, bandwidth)."""
    return waves.where(F.size("samples") > 0).select(
        "clip_id", SP.frame_features("samples", "sample_rate").alias("f")
    )


def _stats(spark: SparkSession, data_dir: str, feature: str, prefix: str, with_count: bool = False) -> DataFrame:
    table = frame_feature_table(Corpus(spark, data_dir).clip_waves.where(F.size("samples") > 0))
    values = F.col(f"f.{feature}")
    cols = [F.size(values).cast("int").alias("n_frames")] if with_count else []
    return table.select("clip_id", *cols, *SP.four_stats(values, prefix))


def frame_energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread, maximum and minimum of the per-frame RMS of each clip."""
    return _stats(spark, data_dir, "rms", "rms", with_count=True)


_SAMPLES = """
WITH c AS (SELECT clip_id, samples, len(samples) AS n FROM clip_waves WHERE len(samples) > 0),
fr AS (SELECT clip_id, unnest(range(0, n // 512 + 1)) AS k FROM c)
"""

FRAME_ENERGY_STATS_SQL = f"""{_SAMPLES},
s AS (SELECT clip_id, n, unnest(range(0, n)) AS i, unnest(samples) AS x FROM c),
m AS (SELECT clip_id, x, unnest(range(greatest(0, CAST(ceil((i - 1023) / 512.0) AS BIGINT)), least(n // 512, (i + 1024) // 512) + 1)) AS k FROM s),
e AS (SELECT clip_id, k, sum(CAST(x AS DOUBLE) * CAST(x AS DOUBLE)) AS ss FROM m GROUP BY clip_id, k),
r AS (SELECT fr.clip_id, sqrt(COALESCE(e.ss, 0) / 2048) AS v FROM fr LEFT JOIN e USING (clip_id, k))
SELECT clip_id, CAST(count(*) AS INTEGER) AS n_frames, avg(v) AS rms_mean, stddev_pop(v) AS rms_std, max(v) AS rms_max, min(v) AS rms_min
FROM r GROUP BY clip_id
"""


def zero_crossing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread, maximum and minimum of the per-frame zero-crossing rate of each clip."""
    return _stats(spark, data_dir, "zcr", "zcr", with_count=True)


ZERO_CROSSING_STATS_SQL = f"""{_SAMPLES},
z AS (SELECT clip_id, n, list_concat([CAST(0 AS FLOAT)], samples, [CAST(0 AS FLOAT)]) AS zs FROM c),
p AS (SELECT clip_id, n, unnest(range(1, n + 2)) AS j, zs FROM z),
x AS (SELECT clip_id, n, j - 2 AS i, (zs[j] >= 0) <> (zs[j + 1] >= 0) AS crosses FROM p),
m AS (SELECT clip_id, unnest(range(greatest(0, CAST(ceil((i + 1024 - 2046) / 512.0) AS BIGINT)), least(n // 512, (i + 1024) // 512) + 1)) AS k
      FROM x WHERE crosses),
e AS (SELECT clip_id, k, count(*) AS nc FROM m GROUP BY clip_id, k),
r AS (SELECT fr.clip_id, COALESCE(e.nc, 0) / 2048.0 AS v FROM fr LEFT JOIN e USING (clip_id, k))
SELECT clip_id, CAST(count(*) AS INTEGER) AS n_frames, avg(v) AS zcr_mean, stddev_pop(v) AS zcr_std, max(v) AS zcr_max, min(v) AS zcr_min
FROM r GROUP BY clip_id
"""


def spectral_centroid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four statistics of the per-frame spectral centroid of each clip."""
    return _stats(spark, data_dir, "centroid", "centroid")


def spectral_rolloff_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four statistics of the per-frame 85 % spectral roll-off frequency of each clip."""
    return _stats(spark, data_dir, "rolloff", "rolloff")


def spectral_bandwidth_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four statistics of the per-frame spectral bandwidth around the centroid of each clip."""
    return _stats(spark, data_dir, "bandwidth", "bandwidth")


def peak_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant frequency of each whole clip from its unwindowed spectrum."""
    waves = Corpus(spark, data_dir).clip_waves.where(F.size("samples") >= 2)
    peak = waves.select("clip_id", "sample_rate", F.size("samples").alias("_n"), SP.whole_clip_peak("samples").alias("p"))
    return peak.select(
        "clip_id",
        F.col("p.peak_bin").alias("peak_bin"),
        (F.col("p.peak_bin") * F.col("sample_rate").cast("double") / F.col("_n")).alias("peak_hz"),
        F.col("p.peak_magnitude").alias("peak_magnitude"),
    )


def _row_stats(spark: SparkSession, data_dir: str, udf_factory, index: str, rate: float | None) -> DataFrame:
    """One row per non-empty clip and matrix row: four statistics over the frames."""
    waves = Corpus(spark, data_dir).clip_waves.where(F.size("samples") > 0)
    out_rate = F.col("sample_rate") if rate is None else F.lit(int(rate))
    per_clip = waves.select("clip_id", out_rate.alias("sample_rate"), udf_factory(rate)("samples", "sample_rate").alias("_m"))
    stats = per_clip.select(
        "clip_id", "sample_rate", F.size(F.col("_m")[0]).cast("int").alias("n_frames"), F.inline(SP.row_stats(F.col("_m"), index))
    )
    return stats.select("clip_id", "sample_rate", "n_frames", index, "mean", "std", "max", "min")


def mfcc_stats(spark: SparkSession, data_dir: str, rate: float | None = None) -> DataFrame:
    """Thirteen cepstral coefficients per frame of each clip, each summarised by mean, std, max and min.

    One row per clip and coefficient (0..12).  Clips are analysed at their stored rate unless
    ``rate`` asks for a conversion first.
    """
    return _row_stats(spark, data_dir, TB.mfcc_frames, "coefficient", rate)


def spectral_contrast_stats(spark: SparkSession, data_dir: str, rate: float = 22050.0) -> DataFrame:
    """Seven-band spectral contrast per frame of each clip, each band summarised by four statistics.

    The octave bands reach 6.4-12.8 kHz, so clips are converted to ``rate`` (22,050 Hz, the
    analysis rate of the hand-made features) first.  One row per clip and band (0..6).
    """
    return _row_stats(spark, data_dir, TB.contrast_frames, "band", rate)


def chroma_stats(spark: SparkSession, data_dir: str, rate: float | None = None) -> DataFrame:
    """Twelve pitch-class energies per frame of each clip, each summarised by four statistics.

    One row per clip and pitch class (0 = C .. 11 = B, named in ``pitch_class``).
    """
    stats = _row_stats(spark, data_dir, TB.chroma_frames, "pitch_index", rate)
    names = F.element_at(F.array(*[F.lit(p) for p in TB.PITCH_CLASSES]), F.col("pitch_index") + 1)
    return stats.select("clip_id", "sample_rate", "n_frames", "pitch_index", names.alias("pitch_class"), "mean", "std", "max", "min")


VECTOR_WIDTH = 196

_STATS = ("mean", "std", "max", "min")

# Names of the hand-made vector's positions, in order.
HANDCRAFTED_NAMES = (
    [f"sample_{s}" for s in (*_STATS, "median")]
    + [f"rms_{s}" for s in _STATS]
    + [f"mfcc{i}_{s}" for i in range(TB.N_MFCC) for s in _STATS]
    + [f"centroid_{s}" for s in _STATS]
    + [f"rolloff_{s}" for s in _STATS]
    + [f"zcr_{s}" for s in _STATS]
    + [f"contrast{i}_{s}" for i in range(TB.CONTRAST_BANDS + 1) for s in _STATS]
    + [f"chroma{i}_{s}" for i in range(TB.N_CHROMA) for s in _STATS]
    + ["tempo", "peak_hz"]
    + [f"bandwidth_{s}" for s in _STATS]
)
HANDCRAFTED_NAMES += [f"pad{i}" for i in range(VECTOR_WIDTH - len(HANDCRAFTED_NAMES))]


def _per_row(matrix: Column) -> Column:
    return F.flatten(F.transform(matrix, SP.stat_values))


def handcrafted_vector(d: Column, width: int = VECTOR_WIDTH) -> Column:
    """The fixed-order vector from a :data:`clipworks.functions.timbre.DESCRIPTORS` struct, zero padded or cut to ``width``.

    Order: five sample statistics, RMS, 13 cepstral coefficients, centroid, roll-off,
    zero-crossing rate, 7 contrast bands, 12 chroma classes (four statistics each), tempo
    (not estimated: 0), peak frequency, bandwidth.
    """
    parts = F.concat(
        d["samples"],
        SP.stat_values(d["rms"]),
        _per_row(d["mfcc"]),
        SP.stat_values(d["centroid"]),
        SP.stat_values(d["rolloff"]),
        SP.stat_values(d["zcr"]),
        _per_row(d["contrast"]),
        _per_row(d["chroma"]),
        F.array(F.lit(0.0), d["peak_hz"]),
        SP.stat_values(d["bandwidth"]),
        F.array_repeat(F.lit(0.0), width),
    )
    return F.slice(parts, 1, width).cast("array<float>")


def handcrafted_features(waves: DataFrame, rate: float = 22050.0, seconds: float = 3.0) -> DataFrame:
    """``(clip_id, sample_rate, n_samples, features)`` of every non-empty clip of ``waves``.

    Each clip is cut to its first ``seconds`` at its own rate, converted to ``rate`` and
    described; the vector is float32 like the models expect.
    """
    described = waves.where(F.size("samples") > 0).select(
        "clip_id", TB.descriptor_udf(float(rate), float(seconds))("samples", "sample_rate").alias("_d")
    )
    return described.select(
        "clip_id",
        F.lit(int(rate)).alias("sample_rate"),
        F.col("_d.n_samples").alias("n_samples"),
        handcrafted_vector(F.col("_d")).alias("features"),
    )


def handcrafted_feature_vectors(spark: SparkSession, data_dir: str, rate: float = 22050.0, seconds: float = 3.0) -> DataFrame:
    """The 196-wide hand-made feature vector of every decoded clip (first 3 s at 22,050 Hz).

    155 positions are computed, the rest are zero padding; :data:`HANDCRAFTED_NAMES` names them.
    """
    return handcrafted_features(Corpus(spark, data_dir).clip_waves.where(F.size("samples") > 0), rate, seconds)
