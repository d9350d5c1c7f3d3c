"""Structured Streaming form of the live windowing.

Packets are read as a stream in arrival order.  Each packet is copied to the
windows it belongs to, and the state of a window is kept under its device and number
alone: clocks that drift or jitter never split it.  The state holds the first arrival of every packet, however often it is
delivered.  Once the watermark passes the capture time of the window's last packet, the window is closed: it is emitted, once, and its state
goes; it counts as full if all its packets are present and complete.  Progress and state live under the
checkpoint folder, so a stopped query resumes without duplicates or loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clipworks.functions import signal as S
from clipworks.operators.packets import WindowGeometry, packet_windows, valid_packets
from clipworks.operators.windows import WindowLayout
from clipworks.schemas import AUDIO_PACKETS
from clipworks.session import work_dir
from clipworks.sources.tables import read_table


# Default trigger: process everything available, then stop.  A live deployment passes a
# processing-time trigger instead, e.g. {"processingTime": "2 seconds"} (the live settings'
# processing interval); the query then runs until it is stopped.
AVAILABLE_NOW = {"availableNow": True}

#: Bytes of packet files that one micro-batch takes.
BATCH_BYTES = 128 << 20

#: Window state lives in RocksDB; all stores of an executor share one bounded share of its memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "512",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A closed window is almost 200 kB: by default 10,000 of them would leave a Python worker, or enter the next one, at once.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "32",
}

#: Parts of a stream's state for each core.
PARTS_PER_CORE = 2

WINDOWS = "device_id string, window_no bigint, window_start timestamp, window_end timestamp, samples array<float>"


def read_packet_stream(spark: SparkSession, data_dir: str, table: str = "audio_packets", files_per_trigger: int | None = None) -> DataFrame:
    """The packet table of ``data_dir`` as a stream: one file, a folder of part files, or files that land there one by one.

    A micro-batch takes files of up to ``BATCH_BYTES``, or ``files_per_trigger`` files: a backlog of many small files needs few batches.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(AUDIO_PACKETS).option(*limit).parquet(f"{data_dir.rstrip('/')}/{table}*.parquet")


def start_stream(writer: DataStreamWriter, path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that keeps its state on the executors' disks.

    Open windows hold their audio, minutes of it for every device: more than fits the executors' memory.  A stream takes its settings over when it
    starts; those of the session stay as they were.

    Every task of every micro-batch reports to the driver on all parts of the state, so their number follows the cores, not the size of a backlog.
    """
    spark = SparkSession.active()
    conf = spark.conf
    parts = min(int(conf.get("spark.sql.shuffle.partitions")), PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(parts)}
    before = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return writer.trigger(**(trigger or AVAILABLE_NOW)).start(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def closed_windows(packets: DataFrame, g: WindowLayout = WindowLayout(), lateness: str = "10 minutes") -> DataFrame:
    """Every window of a packet stream, once no packet of it can come in time: ``device_id, window_no, window_start, rms, samples``.

    The streaming form of :func:`clipworks.operators.windows.cut_windows`.  A window that lacks packets comes too, without start, loudness and samples, so
    that later stages know it is not to be waited for.
    """
    begin = F.col("seq") * g.packet_len - g.first
    lowest = F.greatest(F.lit(0).cast("long"), F.floor((begin - g.length) / g.hop) + 1)
    highest = F.floor((begin + g.packet_len - 1) / g.hop)
    members = packets.withWatermark("ts", lateness).where(highest >= lowest).select(
        "device_id",
        F.explode(F.sequence(lowest, highest)).alias("window_no"),
        "seq",
        "ts",
        F.unix_micros("ts").alias("captured"),
        F.coalesce(F.unix_micros("received_at"), F.lit(0)).alias("arrived"),
        "pcm",
    )
    packet_us = g.packet_len * 1_000_000 // g.sample_rate

    def assemble(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first = {}
        if state.exists:
            for seq, arrived, captured, pcm in zip(*state.get):
                first[seq] = (arrived, captured, pcm)
        begin = g.first + key[1] * g.hop
        wanted = range(begin // g.packet_len, (begin + g.length - 1) // g.packet_len + 1)
        if state.hasTimedOut:
            state.remove()
            start = rms = samples = None
            if all(k in first and len(first[k][2]) == 2 * g.packet_len for k in wanted):
                offset = begin - wanted[0] * g.packet_len
                pcm = np.frombuffer(b"".join(first[k][2] for k in wanted), np.int16)
                samples = (pcm[offset : offset + g.length] / 32768).astype(np.float32)
                rms = float(np.sqrt(np.mean(np.square(samples, dtype=np.float64))))
                start = pd.Timestamp(first[wanted[0]][1] + offset * 1_000_000 // g.sample_rate, unit="us")
            yield pd.DataFrame({"device_id": [key[0]], "window_no": [key[1]], "window_start": pd.Series([start], dtype="datetime64[us]"), "rms": pd.Series([rms], dtype="float64"), "samples": [samples]})
            return
        for part in parts:
            for seq, arrived, captured, pcm in zip(part["seq"], part["arrived"], part["captured"], part["pcm"]):
                if seq not in first or arrived < first[seq][0]:
                    first[int(seq)] = (int(arrived), int(captured), b"" if pcm is None else np.asarray(pcm, np.int16).tobytes())
        state.update(tuple(map(list, zip(*((k, *v) for k, v in sorted(first.items()))))))
        last = min(captured + (wanted[-1] - k) * packet_us for k, (_, captured, _) in first.items()) // 1000
        state.setTimeoutTimestamp(max(int(last), state.getCurrentWatermarkMs() + 1))

    return members.groupBy("device_id", "window_no").applyInPandasWithState(
        assemble,
        "device_id string, window_no bigint, window_start timestamp, rms double, samples array<float>",
        "seq array<bigint>, arrived array<bigint>, captured array<bigint>, pcm array<binary>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def window_stream(packets: DataFrame, g: WindowGeometry = WindowGeometry(), lateness: str = "10 minutes") -> DataFrame:
    """Closed full windows of a packet stream: ``device_id, window_no, window_start, window_end, samples``."""
    end = F.col("window_start") + F.expr(f"INTERVAL {g.window_ms} MILLISECONDS")
    return closed_windows(packets, g.layout, lateness).where("samples IS NOT NULL").select("device_id", "window_no", "window_start", end.alias("window_end"), "samples")


def packet_issue_stream(packets: DataFrame, packet_len: int = 1024, lateness: str = "10 minutes", block: int = 256) -> DataFrame:
    """Unusable packets of a stream: without payload, with a short one, or delivered before.

    The state holds the numbers already seen of ``block`` packets of a device, until the watermark has passed them.
    """
    sized = packets.withWatermark("ts", lateness).select(
        "device_id", F.floor(F.col("seq") / block).alias("block"), "seq", "ts", F.unix_millis("ts").alias("captured"), F.coalesce(F.unix_micros("received_at"), F.lit(0)).alias("arrived"), F.when(F.col("pcm").isNotNull(), F.size("pcm")).alias("n_samples")
    )

    def judge(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen, last = (set(state.get[0]), state.get[1]) if state.exists else (set(), 0)
        found = []
        for part in parts:
            for seq, captured, size in part.sort_values("arrived", kind="stable")[["seq", "captured", "n_samples"]].itertuples(index=False):
                size = None if pd.isna(size) else int(size)
                if size != packet_len:
                    found.append((key[0], int(seq), "null_pcm" if size is None else "short", size))
                if seq in seen:
                    found.append((key[0], int(seq), "repeat", size))
                seen.add(int(seq))
                last = max(last, int(captured))
        state.update((sorted(seen), last))
        state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(found, columns=["device_id", "seq", "issue", "n_samples"]).astype({"n_samples": "Int32"})

    return sized.groupBy("device_id", "block").applyInPandasWithState(judge, "device_id string, seq bigint, issue string, n_samples int", "seen array<bigint>, last bigint", "append", GroupStateTimeout.EventTimeTimeout)


def run_packet_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, lateness: str = "10 minutes", trigger: dict | None = None, table: str = "audio_packets"
) -> str:
    """Run the windowing stream over everything available, appending closed windows to ``output_dir``.

    Progress and window state are kept in ``output_dir/_checkpoints``; running again resumes
    from there.  Returns the path of the window table.
    """
    base = (output_dir or work_dir(spark, "packet-windows")).rstrip("/")
    packets = read_packet_stream(spark, data_dir, table)
    windows = start_stream(
        window_stream(packets, lateness=lateness).writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{base}/_checkpoints/windows"),
        f"{base}/windows", trigger,
    )
    issues = packet_issue_stream(read_packet_stream(spark, data_dir, table), lateness=lateness)
    quarantine = start_stream(
        issues.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{base}/_checkpoints/quarantine"), f"{base}/quarantine", trigger
    )
    windows.awaitTermination()
    quarantine.awaitTermination()
    return f"{base}/windows"


def packet_windows_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Windows produced by the streaming windowing, read back from its sink."""
    path = run_packet_windows(spark, data_dir, output_dir)
    return spark.read.schema(WINDOWS).parquet(path)


def stream_equals_batch_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, table: str = "field_packets", lateness_minutes: int = 10
) -> DataFrame:
    """Every closed window that the streaming or the batch windowing of a packet table gives, and whether both agree on it.

    A window is closed once it ended ``lateness_minutes`` before the latest capture time of the table.  Running again with the same ``output_dir``
    resumes the stream from its saved progress; a window that came twice would show as two rows.
    """
    path = run_packet_windows(spark, data_dir, output_dir, f"{lateness_minutes} minutes", table=table)
    packets = read_table(spark, data_dir, table)
    # The samples themselves stay where they are: a hash of them travels to the comparison.
    facts = [F.struct("window_start", "window_end", F.xxhash64(F.col("samples").cast("array<float>")).alias("samples")).alias("facts")]
    stream = spark.read.schema(WINDOWS).parquet(path).select("device_id", "window_no", *facts, S.rms("samples").alias("rms"))
    batch = packet_windows(valid_packets(packets)).select("device_id", "window_no", *facts)
    both = stream.alias("s").join(batch.alias("b"), ["device_id", "window_no"], "full")
    latest = packets.agg((F.max("ts") - F.expr(f"INTERVAL {lateness_minutes} MINUTES")).alias("closed"))
    start, end = (F.coalesce(F.col(f"s.facts.{name}"), F.col(f"b.facts.{name}")) for name in ("window_start", "window_end"))
    return both.join(F.broadcast(latest), end <= F.col("closed")).select(
        "device_id", "window_no", start.alias("window_start"), end.alias("window_end"), "rms",
        F.col("s.facts").isNotNull().alias("in_stream"), F.col("b.facts").isNotNull().alias("in_batch"),
        F.coalesce(F.col("s.facts") == F.col("b.facts"), F.lit(False)).alias("same"),
    )
