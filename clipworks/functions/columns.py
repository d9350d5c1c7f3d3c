"""Column expressions shared by the operators.  All of them are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AUDIO_ROOT = "audio"


def expected_path(fold: str | Column = "fold", name: str | Column = "slice_file_name", root: str = AUDIO_ROOT) -> Column:
    """``{root}/fold{fold}/{name}``; null when the fold or the name is null."""
    fold_c = F.col(fold) if isinstance(fold, str) else fold
    name_c = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(f"{root}/fold"), fold_c.cast("string"), F.lit("/"), name_c)


def wav_fold(path: str | Column = "path", root: str = AUDIO_ROOT) -> Column:
    """Fold number of a listing path of the form ``{root}/fold{1..10}/{name}.wav``, else null.

    The fold is written without leading zeros, the name holds no '/', and the extension is
    lower-case ``.wav``; anything else (strays, other folders, ``.WAV``) gives null.
    """
    path_c = F.col(path) if isinstance(path, str) else path
    pattern = rf"^{root}/fold(10|[1-9])/[^/]*\.wav$"
    return F.when(path_c.rlike(pattern), F.regexp_extract(path_c, pattern, 1).cast("int"))


def adequacy(n: str | Column = "n", good: int = 100, limited: int = 50) -> Column:
    """Sample-size band of a class: Good at ``good`` rows or more, Limited at ``limited`` or more, else Poor."""
    n_c = F.col(n) if isinstance(n, str) else n
    return F.when(n_c >= good, "Good").when(n_c >= limited, "Limited").otherwise("Poor")


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole in double; null when the whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def display_name(col: str | Column = "class") -> Column:
    """Human form of a class name: underscores to spaces, each word capitalised."""
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.translate(c, "_", " "))


def percent_text(x: str | Column, decimals: int = 1) -> Column:
    """Ratio rendered as a percentage string, e.g. 0.8734 -> '87.3%'."""
    c = F.col(x) if isinstance(x, str) else x
    return F.format_string(f"%.{decimals}f%%", c * F.lit(100.0))


def row_hash(cols: list[str], seed: int) -> Column:
    """Repeatable pseudo-random 64-bit order key of a row for a given seed."""
    return F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
