"""Windows cut at exact samples from packets, with one shuffle of the audio.

A window may begin and end inside a packet, so any length and overlap of the live settings can be used.  Packets are dealt out by device and
block of windows; only packets at the edge of a block go to two of them.  Within a task the packets come sorted, so of repeated
deliveries only the first is ever held, and no task holds more than one block of one device.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Windows of one device that are cut together.
BLOCK_WINDOWS = 64


@dataclass(frozen=True)
class WindowLayout:
    """Window ``k`` covers ``length`` samples of a device from sample ``first + k * hop`` on; packets hold ``packet_len`` samples."""

    length: int = 48000
    hop: int = 32000
    first: int = 0
    packet_len: int = 1024
    sample_rate: int = 16000

    def __post_init__(self):
        if self.length <= 0 or self.hop <= 0 or self.first < 0:
            raise ValueError("windows need a positive length and must advance")


def _cut(device: str, block: int, packets: dict[int, tuple[int, np.ndarray]], g: WindowLayout) -> Iterator[tuple]:
    """The full windows of one block, from its complete packets in order (number: capture time in microseconds, samples)."""
    if not packets:
        return
    numbers = np.fromiter(packets, np.int64, len(packets))
    pcm = np.stack([samples for _, samples in packets.values()])
    for window in range(block * BLOCK_WINDOWS, (block + 1) * BLOCK_WINDOWS):
        begin = g.first + window * g.hop
        first, last = begin // g.packet_len, (begin + g.length - 1) // g.packet_len
        at = int(np.searchsorted(numbers, first))
        upto = at + last - first + 1
        if upto <= len(numbers) and numbers[at] == first and numbers[upto - 1] == last:
            offset = begin - first * g.packet_len
            samples = (pcm[at:upto].ravel()[offset : offset + g.length] / 32768).astype(np.float32)
            rms = float(np.sqrt(np.mean(np.square(samples, dtype=np.float64))))
            yield device, window, packets[first][0] + offset * 1_000_000 // g.sample_rate, rms, samples


def cut_windows(packets: DataFrame, g: WindowLayout = WindowLayout()) -> DataFrame:
    """``device_id, window_no, window_start, rms, samples`` of every window whose samples are all there.

    Of a packet delivered several times the first arrival counts; one without its full payload counts as missing.
    ``window_start`` is the capture time of the window's first sample by the clock of the packet that holds it.
    """
    begin = F.col("seq") * g.packet_len - g.first
    lowest = F.greatest(F.lit(0).cast("long"), F.floor((begin - g.length) / g.hop) + 1)
    highest = F.floor((begin + g.packet_len - 1) / g.hop)
    dealt = (
        packets.withColumn("position", F.monotonically_increasing_id())
        .where(highest >= lowest)
        .select(
            "device_id",
            F.explode(F.sequence(F.floor(lowest / BLOCK_WINDOWS), F.floor(highest / BLOCK_WINDOWS))).alias("block"),
            "seq", "received_at", "position", F.unix_micros("ts").alias("captured"), "pcm",
        )
        .repartition("device_id", "block")
        .sortWithinPartitions("device_id", "block", "seq", "received_at", "position")
    )

    def rows(found: list[tuple]) -> pa.RecordBatch:
        devices, windows, starts, levels, samples = zip(*found)
        lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * g.length, np.concatenate(samples))
        times = pa.array(starts, pa.int64()).cast(pa.timestamp("us", "UTC"))
        return pa.RecordBatch.from_arrays([pa.array(devices), pa.array(windows, pa.int64()), times, pa.array(levels), lists], ["device_id", "window_no", "window_start", "rms", "samples"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last, held = None, None, {}
        for batch in batches:
            pcm = batch.column("pcm")
            sizes = pc.fill_null(pc.list_value_length(pcm), -1).to_pylist()
            for at, (device, block, seq, captured) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("device_id", "block", "seq", "captured")))):
                if (device, block) != group:
                    if group and (found := list(_cut(*group, held, g))):
                        yield rows(found)
                    group, last, held = (device, block), None, {}
                if seq != last and sizes[at] == g.packet_len:
                    held[seq] = captured, pcm[at].values.to_numpy(zero_copy_only=False).astype(np.int16)
                last = seq
        if group and (found := list(_cut(*group, held, g))):
            yield rows(found)

    return dealt.select("device_id", "block", "seq", "captured", "pcm").mapInArrow(assemble, "device_id string, window_no long, window_start timestamp, rms double, samples array<float>")
