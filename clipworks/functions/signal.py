"""Array expressions over decoded samples, all built-in higher-order functions (JVM side).

They are meant to run on the waveform scan itself, before any shuffle, so that only the
scalar results -- never the sample arrays -- travel through an exchange.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def n_samples(samples: str | Column = "samples") -> Column:
    return F.size(_c(samples))


def sum_squares(samples: str | Column = "samples") -> Column:
    """Sum of squared samples, accumulated in double."""
    return F.aggregate(_c(samples), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def sample_sum(samples: str | Column = "samples") -> Column:
    return F.aggregate(_c(samples), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))


def rms(samples: str | Column = "samples") -> Column:
    """Root mean square in double; null for an empty array."""
    s = _c(samples)
    return F.sqrt(F.try_divide(sum_squares(s), F.size(s).cast("double")))


def peak(samples: str | Column = "samples") -> Column:
    """Largest absolute sample, in double: the larger of the maximum and the negated minimum (native array functions)."""
    s = _c(samples)
    return F.greatest(F.array_max(s), -F.array_min(s)).cast("double")


def _count_below(samples: Column, threshold: Column) -> Column:
    """Number of samples with ``|x| < threshold``.

    The threshold rides in the accumulator's initial value, which is evaluated once per row,
    so the plan stays linear in the clip length even when the optimiser inlines an
    expensive threshold expression (such as the clip's peak, when nothing else reads it)
    into this one.
    """
    zero = F.struct(F.lit(0).cast("int").alias("n"), threshold.alias("t"))
    acc = F.aggregate(
        samples,
        zero,
        lambda a, x: F.struct((a["n"] + F.when(F.abs(x) < a["t"], 1).otherwise(0)).alias("n"), a["t"].alias("t")),
    )
    return acc["n"]


def silence_ratio(samples: str | Column, peak_col: Column, share_of_peak: float = 0.01) -> Column:
    """Share of samples whose magnitude is strictly below ``share_of_peak`` of the clip's own peak.

    The threshold is rounded to 32-bit float before the comparison, the width of the samples,
    so a sample lying exactly on it is not silent.  An all-zero clip has threshold 0 and ratio 0.
    """
    s = _c(samples)
    threshold = (peak_col.cast("double") * F.lit(share_of_peak)).cast("float")
    return F.try_divide(_count_below(s, threshold).cast("double"), F.size(s).cast("double"))


def mean(samples: str | Column = "samples") -> Column:
    s = _c(samples)
    return F.try_divide(sample_sum(s), F.size(s).cast("double"))


def std_pop(samples: str | Column = "samples", mean_col: Column | None = None) -> Column:
    """Population standard deviation (divide by n), two passes in double.

    The mean rides in the accumulator's initial value, which is evaluated once per row, so
    the plan stays linear in the array length even when ``mean_col`` is an expression over
    the same array (as for the short per-frame series).
    """
    s = _c(samples)
    m = mean(s) if mean_col is None else mean_col
    zero = F.struct(F.lit(0.0).cast("double").alias("d"), m.cast("double").alias("m"))
    acc = F.aggregate(
        s,
        zero,
        lambda a, x: F.struct(
            (a["d"] + (x.cast("double") - a["m"]) * (x.cast("double") - a["m"])).alias("d"), a["m"].alias("m")
        ),
    )
    return F.sqrt(F.try_divide(acc["d"], F.size(s).cast("double")))


def median_of_sorted(sorted_samples: str | Column) -> Column:
    """Median of an ascending array; an even count gives the mean of the two middle values.

    Sort once with ``sort_array`` in an earlier projection and pass that column.
    """
    s = _c(sorted_samples)
    n = F.size(s)
    lo = F.element_at(s, ((n + 1) / 2).cast("int")).cast("double")
    hi = F.element_at(s, (n / 2 + 1).cast("int")).cast("double")
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, lo).otherwise((
        F.element_at(s, (n / 2).cast("int")).cast("double") + hi) / 2)


def pad_or_cut(samples: str | Column, length: Column) -> Column:
    """The first ``length`` samples, zero padded at the end up to ``length``."""
    s = _c(samples)
    n = F.size(s)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), F.greatest(length - n, F.lit(0)).cast("int"))
    return F.when(n >= length, F.slice(s, 1, length)).otherwise(F.concat(s, zeros))


def normalise_peak(samples: str | Column, peak_col: Column, above: float = 1.0) -> Column:
    """Divide every sample by the peak when the peak exceeds ``above``; unchanged otherwise.

    The peak is repeated into an array once and zipped with the samples, so it is evaluated
    once per row rather than once per sample.
    """
    s = _c(samples)
    peaks = F.array_repeat(peak_col.cast("float"), F.size(s))
    return F.when(peak_col > above, F.zip_with(s, peaks, lambda x, p: (x / p).cast("float"))).otherwise(s)


def pcm_to_float(pcm: str | Column = "pcm", scale: float = 32768.0) -> Column:
    """16-bit PCM integers to floats in [-1, 1)."""
    return F.transform(_c(pcm), lambda x: (x.cast("float") / F.lit(scale).cast("float")))
