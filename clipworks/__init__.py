"""clipworks: Spark-native analytics for labelled sound-clip corpora and live sound streams.

The library is organised by what each layer does:

* ``sources``   -- table readers with declared schemas, folder listings, WAV decoding, packet streams.
* ``functions`` -- column expressions (paths, signal levels, display text) and per-clip numerics
  run in Arrow batches (framed spectra, cepstrum, contrast, chroma, rate conversion).
* ``operators`` -- DataFrame-in / DataFrame-out building blocks (filters, profiles, splits, scoring).
* ``plans``     -- jobs over a folder of tables: each takes ``(spark, data_dir, ...)`` and returns a
  DataFrame (corpus checks, cleaning, split, features, embeddings, models, clip reports, live packets).
* ``streaming`` -- Structured Streaming forms of the live windowing, detection and silence monitor.
"""

__version__ = "0.1.0"
