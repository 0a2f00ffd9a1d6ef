"""Multi-page 8-bit grey TIFF files: reading stacks and writing preview images.

Decoding runs on executors (the ``binaryFile`` source gives one row per file); only
uncompressed or Deflate strips of 8-bit single-channel pages are accepted, in either byte
order. Anything else raises with the file's path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Baseline TIFF tag numbers used here.
TAG_WIDTH, TAG_HEIGHT, TAG_BITS, TAG_COMPRESSION = 256, 257, 258, 259
TAG_PHOTOMETRIC, TAG_STRIP_OFFSETS, TAG_SAMPLES, TAG_ROWS_PER_STRIP, TAG_STRIP_BYTES = 262, 273, 277, 278, 279
# Field types: SHORT and LONG.
TYPE_SHORT, TYPE_LONG = 3, 4


def _codec():
    """The codec and a file-system opener, defined in a closure so that Spark ships them to
    executors by value; executors need no copy of this package."""
    import struct
    import zlib

    def encode(pages: list[tuple[int, int, bytes]]) -> bytes:
        """A little-endian, uncompressed TIFF with one 8-bit grey page per ``(width, height, bytes)``."""
        if not pages:
            raise ValueError("a TIFF file needs at least one page")
        out = bytearray(b"II*\x00\x00\x00\x00\x00")
        ifd_link = 4
        for width, height, pixels in pages:
            if len(pixels) != width * height:
                raise ValueError("page length does not match its width and height")
            data_at = len(out)
            out += pixels
            if len(out) % 2:
                out += b"\x00"
            ifd_at = len(out)
            struct.pack_into("<I", out, ifd_link, ifd_at)
            entries = [
                (TAG_WIDTH, TYPE_LONG, width), (TAG_HEIGHT, TYPE_LONG, height), (TAG_BITS, TYPE_SHORT, 8),
                (TAG_COMPRESSION, TYPE_SHORT, 1), (TAG_PHOTOMETRIC, TYPE_SHORT, 1),
                (TAG_STRIP_OFFSETS, TYPE_LONG, data_at), (TAG_SAMPLES, TYPE_SHORT, 1),
                (TAG_ROWS_PER_STRIP, TYPE_LONG, height), (TAG_STRIP_BYTES, TYPE_LONG, len(pixels)),
            ]
            out += struct.pack("<H", len(entries))
            for tag, kind, value in entries:
                if kind == TYPE_SHORT:
                    out += struct.pack("<HHIHH", tag, kind, 1, value, 0)
                else:
                    out += struct.pack("<HHII", tag, kind, 1, value)
            ifd_link = len(out)
            out += b"\x00\x00\x00\x00"
        return bytes(out)


    def decode(content: bytes, path: str = "<bytes>") -> list[tuple[int, int, bytes]]:
        """Pages of a TIFF file as ``(width, height, bytes)``; raises on anything unsupported."""
        if len(content) < 8:
            raise ValueError(f"{path}: empty or truncated file")
        order = {b"II": "<", b"MM": ">"}.get(content[:2])
        if order is None or struct.unpack(order + "H", content[2:4])[0] != 42:
            raise ValueError(f"{path}: not a TIFF file")
        sizes = {1: 1, 2: 1, 3: 2, 4: 4}
        pages, seen = [], set()
        offset = struct.unpack(order + "I", content[4:8])[0]
        while offset:
            if offset + 2 > len(content) or offset in seen:
                raise ValueError(f"{path}: broken page directory")
            seen.add(offset)
            count = struct.unpack(order + "H", content[offset : offset + 2])[0]
            tags = {}
            for k in range(count):
                at = offset + 2 + 12 * k
                tag, kind, n = struct.unpack(order + "HHI", content[at : at + 8])
                if kind not in sizes:
                    continue
                size = sizes[kind] * n
                where = at + 8 if size <= 4 else struct.unpack(order + "I", content[at + 8 : at + 12])[0]
                fmt = {1: "B", 2: "B", 3: "H", 4: "I"}[kind]
                tags[tag] = struct.unpack(order + fmt * n, content[where : where + size])
            offset = struct.unpack(order + "I", content[offset + 2 + 12 * count : offset + 6 + 12 * count])[0]
            width, height = tags[TAG_WIDTH][0], tags[TAG_HEIGHT][0]
            if tags.get(TAG_BITS, (1,))[0] != 8 or tags.get(TAG_SAMPLES, (1,))[0] != 1:
                raise ValueError(f"{path}: only 8-bit grey pages are supported")
            compression = tags.get(TAG_COMPRESSION, (1,))[0]
            strips = [content[o : o + n] for o, n in zip(tags[TAG_STRIP_OFFSETS], tags[TAG_STRIP_BYTES], strict=True)]
            if compression in (8, 32946):
                strips = [zlib.decompress(strip) for strip in strips]  # each is compressed by itself
            elif compression != 1:
                raise ValueError(f"{path}: unsupported compression {compression}")
            pixels = b"".join(strips)
            if len(pixels) != width * height:
                raise ValueError(f"{path}: page {len(pages)} has {len(pixels)} bytes, not {width} x {height}")
            pages.append((width, height, pixels))
        if not pages:
            raise ValueError(f"{path}: no pages")
        return pages

    def open_folder(folder):
        from pyarrow import fs

        if folder.startswith("file:"):
            return fs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
        if "://" in folder:
            return fs.FileSystem.from_uri(folder)
        return fs.LocalFileSystem(), folder

    return encode, decode, open_folder


encode, decode, _open_folder = _codec()


DECODED_SCHEMA = (
    "file_name string, stack_id bigint, kind string, page int, pages int, width int, height int, "
    "pixels binary, error string"
)


def decode_contents(files: DataFrame) -> DataFrame:
    """Decode stack files given as ``path, content``, one row per page (see ``decode_files``).

    A file is decoded whole by one task, so it must fit a row: at most 2 GB.
    """
    decode_pages = decode

    def pages_of(batches):
        import os
        import struct
        import zlib

        import pandas as pd

        columns = ["file_name", "stack_id", "kind", "page", "pages", "width", "height", "pixels", "error"]
        for batch in batches:
            rows = []
            for file_path, content in zip(batch["path"], batch["content"]):
                name = os.path.basename(file_path)
                stem, _, kind = name[: -len(".tiff")].rpartition("_")
                if kind not in ("image", "dist") or not stem.isdigit():
                    rows.append((name, None, None, None, None, None, None, None, "expected <id>_image.tiff or <id>_dist.tiff"))
                    continue
                try:
                    decoded = decode_pages(bytes(content), file_path)
                except (ValueError, KeyError, IndexError, struct.error, zlib.error) as exc:
                    rows.append((name, int(stem), kind, None, None, None, None, None, str(exc) or "unreadable TIFF"))
                    continue
                for z, (w, h, px) in enumerate(decoded):
                    rows.append((name, int(stem), kind, z, len(decoded), w, h, px, None))
            yield pd.DataFrame(rows, columns=columns)

    return files.select("path", "content").mapInPandas(pages_of, DECODED_SCHEMA)


def decode_files(spark: SparkSession, path: str, expected_pages: DataFrame | None = None) -> DataFrame:
    """Decode every ``<id>_image.tiff`` and ``<id>_dist.tiff`` under ``path``, one row per page.

    A file that cannot be used (a name of another form, an empty or non-TIFF file, an
    unsupported page format) gives one row with its ``error`` and no pages. With
    ``expected_pages`` (``stack_id, pages``) every page of a file whose page count differs
    carries an error too. Each file is decoded by one task.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.tiff")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    decoded = decode_contents(files)
    if expected_pages is None:
        return decoded
    want = expected_pages.select("stack_id", F.col("pages").alias("expected"))
    checked = decoded.join(want, "stack_id", "left")
    wrong = F.when(
        F.col("expected").isNotNull() & (F.col("pages") != F.col("expected")),
        F.concat(F.col("pages").cast("string"), F.lit(" pages, expected "), F.col("expected").cast("string")),
    )
    return checked.select(*[c for c in decoded.columns if c != "error"], F.coalesce("error", wrong).alias("error"))


def read_stacks(
    spark: SparkSession, path: str, expected_pages: DataFrame | None = None, on_error: str = "fail"
) -> DataFrame:
    """Pages of the stack files under ``path`` with the columns of ``stack_pages``.

    ``on_error='fail'`` stops the job at the first rejected file, naming it; ``'skip'`` leaves
    rejected files out (``decode_files`` lists them with their reason).
    """
    decoded = decode_files(spark, path, expected_pages)
    cols = ["file_name", "stack_id", "kind", "page", "pages", "width", "height", "pixels"]
    if on_error == "skip":
        return decoded.where(F.col("error").isNull()).select(*cols)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'skip', not {on_error!r}")
    failed = F.raise_error(F.concat(F.lit("rejected stack file "), F.col("file_name"), F.lit(": "), F.col("error")))
    return decoded.where(F.when(F.col("error").isNull(), F.lit(True)).otherwise(failed.cast("boolean"))).select(*cols)


def write_stacks(pages: DataFrame, folder: str) -> None:
    """Write each (stack, kind) as one multi-page TIFF ``<id>_<kind>.tiff`` under ``folder``.

    Pages of one file are grouped in one task; files are written from executors through
    Arrow's file systems (local, HDFS, S3), so nothing passes through the Spark driver.
    """
    encode_pages, open_folder = encode, _open_folder

    def write(group):
        import pandas as pd

        group = group.sort_values("page").drop_duplicates("page")
        stack, kind = int(group["stack_id"].iloc[0]), group["kind"].iloc[0]
        content = encode_pages(list(zip(group["width"], group["height"], group["pixels"])))
        filesystem, root = open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        name = f"{stack}_{kind}.tiff"
        with filesystem.open_output_stream(f"{root}/{name}") as out:
            out.write(content)
        return pd.DataFrame({"file_name": [name], "bytes": [len(content)]})

    cols = pages.select("stack_id", "kind", "page", "width", "height", "pixels")
    cols.groupBy("stack_id", "kind").applyInPandas(write, "file_name string, bytes bigint").collect()


def write_images(images: DataFrame, folder: str) -> list[str]:
    """Write each ``(file_name, width, height, pixels)`` row as a one-page grey TIFF."""
    encode_pages, open_folder = encode, _open_folder

    def write(batches):
        import pandas as pd

        filesystem, root = open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            for name, w, h, px in zip(batch["file_name"], batch["width"], batch["height"], batch["pixels"]):
                with filesystem.open_output_stream(f"{root}/{name}") as out:
                    out.write(encode_pages([(int(w), int(h), bytes(px))]))
            yield pd.DataFrame({"file_name": batch["file_name"]})

    written = images.select("file_name", "width", "height", "pixels").mapInPandas(write, "file_name string")
    return [r.file_name for r in written.collect()]
