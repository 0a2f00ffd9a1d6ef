"""TIFF files in both byte orders, with several strips, compressed or not, and damaged ones; all made up for the tests."""

import struct
import zlib

import pytest

from cairn.plans import volumes
from cairn.sources import tiff

PIXELS = bytes(range(60))


def tiff_file(order: str, deflate: bool, rows: int = 4, width: int = 6, height: int = 10) -> bytes:
    strips = [PIXELS[i : i + rows * width] for i in range(0, width * height, rows * width)]
    data = [zlib.compress(s) if deflate else s for s in strips]
    body, offsets = b"", []
    for strip in data:
        offsets.append(8 + len(body))
        body += strip
    lists_at = 8 + len(body)
    body += struct.pack(f"{order}{2 * len(data)}I", *offsets, *map(len, data))
    tags = [(256, 4, 1, width), (257, 4, 1, height), (258, 3, 1, 8), (259, 3, 1, 8 if deflate else 1), (273, 4, len(data), lists_at),
            (277, 3, 1, 1), (278, 4, 1, rows), (279, 4, len(data), lists_at + 4 * len(data))]
    directory = struct.pack(f"{order}H", len(tags))
    for tag, kind, n, value in tags:
        directory += struct.pack(f"{order}HHI", tag, kind, n) + (struct.pack(f"{order}HH", value, 0) if kind == 3 else struct.pack(f"{order}I", value))
    head = (b"II" if order == "<" else b"MM") + struct.pack(f"{order}HI", 42, 8 + len(body))
    return head + body + directory + struct.pack(f"{order}I", 0)


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("deflate", [False, True])
def test_strips_in_both_byte_orders(order, deflate):
    assert tiff.decode(tiff_file(order, deflate)) == [(6, 10, PIXELS)]


def test_damaged_files_are_reported(spark):
    good = tiff_file("<", True)
    damaged = bytearray(good)
    damaged[14] ^= 0xFF
    files = [("1_image.tiff", good), ("2_image.tiff", bytes(damaged)), ("3_dist.tiff", good[:40]), ("4_dist.tiff", b""), ("5_dist.tiff", b"plain text")]
    rows = tiff.decode_contents(spark.createDataFrame(files, "path string, content binary")).collect()
    assert {r.file_name: r.error is None for r in rows} == {name: name == "1_image.tiff" for name, _ in files}


def test_training_set_from_files(spark, sf0001):
    pages = volumes.stack_pages_from_tiff(spark, sf0001)
    assert 0 < pages.count() and pages.where("octet_length(pixels) <> width * height").count() == 0
    held = spark.read.parquet(f"{sf0001}/tiff_files.parquet")
    assert pages.select("file_name").distinct().count() < held.count()
    examples = volumes.training_set_from_tiff(spark, sf0001, shape=(3, 3, 3), n=50)
    assert examples.count() == 8 * 50 and examples.where("size(neighbours) <> 27 OR label NOT IN (0, 1)").count() == 0
