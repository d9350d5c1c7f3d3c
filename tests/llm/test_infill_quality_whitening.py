"""Fill-in-middle texts, text quality and whitened vectors: brute force, round trips and held-out accuracy on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipworks.llm import infill, quality, queries, whitening

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def written(df, folder: str, name: str):
    df.write.parquet(f"{folder}/{name}.parquet")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def infilled(doc_id: int, text: str) -> tuple:
    """The arrangement by its plain definition."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    code = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    first, second, _, order = (int(code[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, digest(text), digest(text)
    a, b = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form, made = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if order % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(lines), form, len(prefix), len(middle), digest(made), digest(text)


def test_infill_equals_its_definition_and_comes_back_exactly(spark, out_dir):
    rng = random.Random(3)
    texts = {k: "".join(rng.choice(["word ", "é", "漢🙂", "\n", "<", "P>", "S", ">"]) for _ in range(rng.choice([1, 4, 60]))) for k in range(200)}
    texts |= {900: None, 901: "", 902: "\n", 903: "no end", 904: "a <M> b\nc", 905: "long line\n" * 50_000, 906: "<P", 907: "<P\n" * 9}
    rows = [(k, t, None, None, 0) for k, t in texts.items()]
    written(spark.createDataFrame([*rows, rows[5], rows[5]], DOCUMENTS).repartition(3), out_dir, "documents")
    found = [tuple(r) for r in queries.infill_texts(spark, out_dir).collect()]
    assert len(found) == len(rows) + 2
    assert set(found) == {(k, *infilled(k, t or "")) for k, t in texts.items()}


def test_infill_of_nothing_with_clashing_columns_and_with_other_sentinels(spark):
    docs = spark.createDataFrame([(1, "a\nb\n", 5, "x"), (None, "c", 6, "y")], "doc_id long, text string, infill int, restored string")
    own = infill.Infill(prefix=b"[pre]", suffix=b"[suf]", middle=b"[mid]", suffix_first=0)
    rows = infill.restore_texts(infill.arrange_texts(docs, own), own).collect()
    assert {r["restored"] for r in rows} == {"a\nb\n", "c"} and {r["infill"]["form"] for r in rows} == {"psm"}
    assert all(r["infill"]["output"].startswith("[pre]") for r in rows)
    assert infill.restore_texts(infill.arrange_texts(docs.limit(0))).count() == 0
    assert {r["infill"]["form"] for r in infill.arrange_texts(docs, infill.Infill(rate=0)).collect()} == {"plain"}
    for marks in ({"prefix": b"aba"}, {"prefix": b""}, {"prefix": b"<S>x"}, {"prefix": b"<S>"}):
        with pytest.raises(ValueError):
            infill.Infill(**marks)


def test_blocks_of_any_size_change_places():
    for sizes in ((0, 3), (1, 1), (5, 2), (200_000, 70_001)):
        a, b = (random.Random(size).randbytes(size) for size in sizes)
        data = bytearray(b"<" + a + b + b">")
        infill.rotate(data, 1, 1 + len(a), 1 + len(a) + len(b))
        assert bytes(data) == b"<" + b + a + b">"


@pytest.fixture(scope="module")
def graded() -> list[tuple[int, str, int]]:
    """Made-up prose and made-up junk."""
    rng = random.Random(11)
    words = "the of river stone house light under morning paper walked green slowly answer window bread".split()
    rows = []
    for k in range(600):
        own = rng.choices(words, k=rng.randint(8, 200))
        good = k % 3 > 0
        rows.append((k, " ".join(own) + "." if good else " | ".join(w.upper() + "!!" for w in own), int(good)))
    return rows


def test_quality_of_texts_whose_labels_were_never_seen(spark, graded, out_dir):
    odd = [(1000, None), (1001, ""), (1002, "word " * 400_000), (5, graded[5][1])]
    written(spark.createDataFrame([*((k, t, None, None, 0) for k, t, _ in graded), *((k, t, None, None, 0) for k, t in odd)], DOCUMENTS), out_dir, "documents")
    labels = [(k, q if zlib.crc32(str(k).encode()) % 3 != 1 else 1 - q, 0) for k, _, q in graded]
    written(spark.createDataFrame([*labels, (7, None, None), (None, 1, 1), labels[0]], "doc_id long, quality int, toxic int"), out_dir, "labels")
    found = queries.quality_scores(spark, out_dir).collect()
    assert len(found) == len(graded) + len(odd)
    truth = {k: q for k, _, q in graded}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) and r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found)
    held = [r["predicted"] == truth[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] in truth]
    assert sum(held) >= 0.98 * len(held) > 100
    assert len({r["score"] for r in found if r["doc_id"] in (1000, 1001)}) == 1


def test_quality_without_texts_or_with_one_label_only(spark):
    docs = spark.createDataFrame([(1, "a b c", 9), (2, None, 9)], "doc_id long, text string, quality_score int")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert quality.keep_good(docs, quality.fit_quality(docs, labels)).columns == docs.columns
    assert quality.keep_good(docs, quality.fit_quality(docs, labels)).count() == 2
    assert quality.keep_good(docs, quality.fit_quality(docs, labels.withColumn("quality", F.lit(0)))).count() == 0
    nothing = quality.fit_quality(docs.limit(0), labels.limit(0))
    assert [r["quality_score"] for r in quality.score_quality(docs, nothing).collect()] == [0.5, 0.5]
    few = quality.fit_quality(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert quality.score_quality(docs, few).count() == 2


def test_whitened_vectors_equal_a_dense_decomposition(spark, out_dir):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 40)) * np.linspace(0.2, 3, 40)).astype(np.float32)
    rows = [(k, row.tolist(), 1) for k, row in enumerate(data)] + [(0, data[0].tolist(), 1)]
    odd = [(900, None, 1), (901, [1.0] * 39 + [None], 1), (902, [1.0] * 39 + [float("nan")], 1), (903, [float("-inf")] * 40, 1), (904, [], 1), (905, [1.0], 1)]
    written(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(4), out_dir, "embeddings")
    x = np.floor(64 * np.array([r[1] for r in rows], float)).astype(np.int64) + 1_000_000
    away = len(x) * x - x.sum(axis=0)
    centred = away / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    expected = centred @ vectors / np.sqrt(values)
    found = queries.whitened_embeddings(spark, out_dir).toPandas()
    assert len(found) == 32 * len(rows) and set(found["n"]) == {len(rows)} and found["identity_error"].max() < 1e-10
    got = np.zeros((300, 32))
    got[found["vec_id"], found["component"] - 1] = found["whitened"]
    expected = expected[:300]
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert dict(zip(found["vec_id"], found["deviation"])) == {k: int(s) for k, s in enumerate(np.square(away).sum(axis=1)[:300])}
    assert np.allclose(found.groupby("component")["explained"].first(), values / np.trace(centred.T @ centred / len(x)), rtol=1e-10)


def test_whitening_of_equal_vectors_of_few_directions_and_of_none(spark, out_dir):
    shape = "vec_id long, embedding array<double>, whitened int"
    flat = spark.createDataFrame([(k, [float(k % 3), 2.0, float(k % 3)], 4) for k in range(9)], shape)
    vectors = whitening.usable_vectors(flat, 10)
    fitted = whitening.fit_whitening(vectors)
    assert len(fitted.values) == 1 and fitted.identity_error < 1e-12 and abs(fitted.explained[0] - 1) < 1e-12
    assert {len(r["whitened"]) for r in whitening.whiten(vectors, fitted).collect()} == {1}
    same = whitening.usable_vectors(flat.withColumn("embedding", F.array(F.lit(1.0), F.lit(2.0))), 10)
    assert len(whitening.fit_whitening(same).values) == 0
    assert {(tuple(r["whitened"]), int(r["deviation"])) for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()} == {((), 0)}
    assert whitening.fit_whitening(whitening.usable_vectors(flat.limit(0), 10)) is None
    written(flat.limit(0), out_dir, "embeddings")
    assert queries.whitened_embeddings(spark, out_dir).count() == 0


def test_eigenpairs_of_wide_operators():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    for values in (1 / np.arange(1, 201.0) ** 1.5, np.linspace(2, 1, 200), np.repeat([1.0, 0.5], 100), np.repeat([1.0, 0.0], [10, 190])):
        matrix = (basis * values) @ basis.T
        got, vectors = whitening.leading_pairs(lambda block: matrix @ block, 200, 12)
        assert np.allclose(got, np.sort(values)[::-1][:12], atol=1e-12)
        assert np.linalg.norm(matrix @ vectors - vectors * got, axis=0).max() < 1e-12
