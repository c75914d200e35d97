"""Token ids of a corpus as length-delimited binary records with an offset index.

A record is ``length (u64) | masked CRC-32C of it (u32) | data | masked CRC-32C
of the data (u32)``, all little-endian: the framing that common training
loaders read. The data are the document's id, a flag whether it has one, the
bytes per token id, and the token ids. Beside each record file lies an index of
u64 offsets, one per record and the end, so a loader can read records in any order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tablero.llm.common import stored
from tablero.session import run_dir
from tablero.sources.tables import read_table

END_ID = 2
HEAD = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("width", "u1")])
MANIFEST = "part int, path string, n_records long, n_tokens long"
RECORDS = "doc_id long, start long, n_tokens long, ids_crc32 long, path string, offset long"

_CACHED_WORDS = 400_000  # about 80 MB, kept twice
_TOGETHER = 1 << 20  # characters of text whose words are looked up together
_READ_BYTES = 16 << 20
_CRC_BLOCK = 512
# White space on which both Python and the tokenizer part words; the ASCII
# separators 1C to 1F part them in Python only.
_ONLY_PYTHON = re.compile("[\x1c-\x1f]")
_WORD = re.compile("[^ \t-\r]+")
_BEYOND_LATIN = "\u0250"
_MARKS = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C of 16-bit values at four places of eight bytes, and the effect of a block of zeros."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(0x82F63B78), byte >> 1)
    after = [byte]
    for _ in range(7):
        after.append((after[-1] >> 8) ^ byte[after[-1] & 255])
    pair = np.arange(65536)
    places = np.stack([after[7 - 2 * j][pair & 255] ^ after[6 - 2 * j][pair >> 8] for j in range(4)])
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(_CRC_BLOCK // 8):
        bits = places[0][bits & 0xFFFF] ^ places[1][bits >> 16]
    skip = np.zeros((2, 65536), np.uint32)
    for i in range(32):
        skip[i // 16] ^= np.where(pair >> (i % 16) & 1, bits[i], 0).astype(np.uint32)
    return places, skip


def masked_crc32c(records: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of byte strings of at least 4 bytes, all computed together.

    Strings are padded in front to whole blocks, blocks are summed side by
    side, and the sums of a string's blocks are then chained.
    """
    places, skip = _crc_tables()
    blocks = np.array([-(-len(r) // _CRC_BLOCK) for r in records])
    ends = np.cumsum(blocks)
    data = np.zeros((int(blocks.sum()), _CRC_BLOCK), np.uint8)
    flat = data.reshape(-1)
    for r, end in zip(records, ends * _CRC_BLOCK):
        flat[end - len(r) : end] = np.frombuffer(r, np.uint8)
        flat[end - len(r) : end - len(r) + 4] ^= 255
    columns = np.ascontiguousarray(data.view("<u2").T)
    sums = np.zeros(len(data), np.uint32)
    for a, b, c, d in columns.reshape(-1, 4, len(data)):
        sums = places[0][a ^ (sums & 0xFFFF)] ^ places[1][b ^ (sums >> 16)] ^ places[2][c] ^ places[3][d]
    order = np.argsort(-blocks, kind="stable")
    left, at, crc = blocks[order], (ends - blocks)[order], np.zeros(len(records), np.uint32)
    for k in range(int(blocks.max(initial=0))):
        n = int(np.searchsorted(-left, -k, "left"))
        crc[:n] = skip[0][crc[:n] & 0xFFFF] ^ skip[1][crc[:n] >> 16] ^ sums[at[:n] + k]
    out = np.empty_like(crc)
    out[order] = ~crc
    return ((out >> 15) | (out << 17)) + np.uint32(0xA282EAD8)


def framed(data: list[bytes]) -> list[bytes]:
    """Each byte string with its length and both checksums around it."""
    lengths = [len(d).to_bytes(8, "little") for d in data]
    heads, tails = masked_crc32c(lengths).astype("<u4"), masked_crc32c(data).astype("<u4")
    return [b"".join((n, h.tobytes(), d, t.tobytes())) for n, h, d, t in zip(lengths, heads, data, tails)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """Encodes texts with a lower-casing tokenizer that parts words at white space and letters from marks.

    Words repeat, so each distinct one is encoded once and its ids are kept;
    words that were not seen for long are forgotten. Letters and the marks that
    follow them are encoded apart, so a word is known before every mark.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = Tokenizer.from_file(path)
    between = tokenizer.encode("0", add_special_tokens=False).ids[0]
    # For small Latin letters the steps before the merges change nothing but bytes into their signs.
    plain = Tokenizer.from_file(path)
    plain.normalizer = normalizers.Sequence([])
    plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    recent: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def encode_new(words: list[str]) -> None:
        """Words of letters share calls, parted by a digit; the others are encoded one by one."""
        latin, letters, others = [], [], []
        for w in words:
            (others if not w.isalpha() else latin if w.islower() and (w.isascii() or max(w) < _BEYOND_LATIN) else letters).append(w)
        for encoder, group in ((plain, latin), (tokenizer, letters)):
            for lo in range(0, len(group), 200):
                own = group[lo : lo + 200]
                ids = np.array(encoder.encode_batch_fast([" 0 ".join([*own, ""])], add_special_tokens=False)[0].ids, np.uint32)
                raw, at = ids.tobytes(), 0
                for w, end in zip(own, (np.flatnonzero(ids == between) * 4).tolist(), strict=True):
                    recent[w] = raw[at:end]
                    at = end + 4
        for w, e in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            recent[w] = np.array(e.ids, np.uint32).tobytes()

    def missing(words: set[str]) -> list[str]:
        """Words that are not known, after older ones were made recent again."""
        new = [w for w in words if w not in recent]
        recent.update((w, older[w]) for w in new if w in older)
        return [w for w in new if w not in recent]

    def look_up(words: set[str]) -> None:
        """Makes every word of ``words`` a recent one."""
        parts, new, shared = {}, [], set()
        for w in missing(words):
            if w.isalpha() and w.islower():
                new.append(w)
                continue
            stem = w.rstrip(_MARKS)
            # A letter whose lower case ends in a mark of its own, as that of İ does, would join the marks that follow.
            if stem and stem[-1] < _BEYOND_LATIN and stem.isalpha() and stem[-1].lower().isalpha():
                parts[w] = (stem.lower() if stem.isascii() or max(stem) < _BEYOND_LATIN and stem.lower().isalpha() else stem, w[len(stem) :])
                shared.update(parts[w])
            else:
                new.append(w)
        encode_new(new + missing(shared.difference(new)))
        for w, (stem, marks) in parts.items():
            recent[w] = recent[stem] + recent[marks]

    def encode(texts: list[str]) -> list[np.ndarray]:
        """Looks up the words of many texts together, so that those they share count once."""
        nonlocal recent, older
        out, lo = [], 0
        while lo < len(texts):
            split, size = [], 0
            while lo < len(texts) and size < _TOGETHER:
                text = texts[lo]
                split.append(_WORD.findall(text) if _ONLY_PYTHON.search(text) else text.split())
                lo, size = lo + 1, size + len(text)
            if len(recent) > _CACHED_WORDS:
                recent, older = {}, recent
            look_up(set().union(*split))
            out += [np.frombuffer(b"".join(map(recent.__getitem__, words)), np.uint32) for words in split]
        return out

    return encode


def _write(folder: str, vocabulary: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}"  # a retried task writes other files
        encode, offsets, tokens = word_encoder(vocabulary), [np.zeros(1, "<u8")], 0
        store.create_dir(root)
        with store.open_output_stream(f"{name}.records") as out:
            for batch in batches:
                for lo in range(0, len(batch), 500):
                    ids, texts = (c.to_pylist() for c in batch.slice(lo, 500).columns)
                    data = []
                    for doc_id, own in zip(ids, encode([t or "" for t in texts])):
                        own = np.append(own, np.uint32(end_id))
                        width = 2 if own.max() < 65536 else 4
                        data.append(np.array((doc_id or 0, doc_id is not None, width), HEAD).tobytes() + own.astype(f"<u{width}").tobytes())
                        tokens += len(own)
                    records = framed(data)
                    out.write(b"".join(records))
                    offsets.append(offsets[-1][-1] + np.cumsum([len(r) for r in records]).astype("<u8"))
        offsets = np.concatenate(offsets)
        with store.open_output_stream(f"{name}.index") as out:
            out.write(offsets.tobytes())
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "path": name, "n_records": len(offsets) - 1, "n_tokens": tokens}],
                                         pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_records", pa.int64()), ("n_tokens", pa.int64())]))

    return write


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encodes every whole text and writes it with ``end_id`` appended, in ascending ``doc_id`` order.

    Returns the manifest: one row per record file, in order. Only files that it
    names belong to the data set; those of tasks that were lost and run again
    do not. A null text counts as empty; rows without an id come first, and
    rows with equal ids follow each other.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(_write(folder, vocabulary, end_id), MANIFEST), "record_manifest")


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_stream(f"{part['path']}.index") as index:
                offsets = np.frombuffer(index.read(), "<u8").astype(np.int64)
            with store.open_input_file(f"{part['path']}.records") as data:
                at, start = 0, part["start"]
                while at < len(offsets) - 1:
                    to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _READ_BYTES, "right")) - 1)
                    raw = data.read_at(int(offsets[to] - offsets[at]), int(offsets[at]))
                    cuts = offsets[at : to + 1] - offsets[at]
                    own = [raw[a + 12 : b - 4] for a, b in zip(cuts[:-1], cuts[1:])]
                    if framed(own) != [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])]:
                        raise ValueError(f"damaged record in {part['path']}.records after byte {offsets[at]}")
                    heads = np.frombuffer(b"".join(r[: HEAD.itemsize] for r in own), HEAD)
                    ids = [np.frombuffer(r, f"<u{h['width']}", offset=HEAD.itemsize).astype("<u4") for r, h in zip(own, heads)]
                    sizes = np.array([len(i) for i in ids])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(heads["doc_id"], pa.int64(), mask=heads["has_id"] == 0), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes),
                        pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()), pa.array([part["path"]] * len(ids)), pa.array(offsets[at:to]),
                    ], names=[c.split()[0] for c in RECORDS.split(", ")])
                    at, start = to, start + int(sizes.sum())

    return read


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record read back and checked: its document, position and length in tokens, checksum of its ids, file and offset.

    ``start`` counts the ids of all records before it. A record whose checksums do not fit raises an error.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts = manifest.withColumn("start", before)
    return parts.repartition(max(1, manifest.count()), "part").mapInArrow(_read(folder), RECORDS)


def report_token_records(spark: SparkSession, base: str) -> DataFrame:
    """The documents table written as token records and read back."""
    folder = run_dir(spark, "token_records")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_records(write_records(read_table(spark, base, "documents"), folder, vocabulary), folder)
