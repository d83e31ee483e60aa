"""Token ids of a corpus in binary files that a training job can read at random.

Each task writes one file: the ids of its documents behind one another, then
where each document ends, then the documents' own ids, then a trailer that says
where these parts lie.  Both lists only rise, so they are kept in Elias-Fano
form: the low bits of each value as they are, the high bits as gaps in unary.
That takes two bits a document more than the low bits, and a sample of every
256th position is enough to find any single value without reading the rest.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm.hashing import text_blocks
from storepulse.session import cut_lineage, shared_folder

TOKENIZER = "word_bpe_49k.json"
END = 2
BLOCK_BYTES = 4 << 20
#: Words whose ids a process remembers; the ones it meets first are the common ones.
KNOWN_WORDS = 400_000
#: Letters that have one lower-case form, and the marks that the tokenizer takes apart from them (no apostrophe: it may belong to the word).
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
READ_IDS = 1 << 19
#: Stands for a missing id while documents are dealt to files.
NO_ID = -(1 << 63)

MAGIC = b"TOKIDS01"
SAMPLE = 256
#: Documents, ids, documents without an id of their own, smallest own id; then of each list: low bits, bytes of its low, high and sample parts.
TRAILER = "<QQQq4Q4Q8s"


class RisingList:
    """Values that never fall, from 0 on, in Elias-Fano form."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high, self.samples = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8), np.frombuffer(samples, "<u8")

    @classmethod
    def of(cls, values: np.ndarray) -> RisingList:
        values = values.astype(np.uint64)
        n = len(values)
        bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        places = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        marks = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        marks[places] = 1
        low = [((values >> np.uint64(b)) & np.uint64(1)).astype(np.uint8) for b in range(bits)]
        packed = np.packbits(np.stack(low, axis=1).ravel(), bitorder="little").tobytes() if bits and n else b""
        return cls(n, bits, packed, np.packbits(marks, bitorder="little").tobytes(), places[::SAMPLE].astype("<u8").tobytes())

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]

    def __getitem__(self, k: int) -> int:
        """One value: the k-th mark is looked for between two samples only."""
        first = int(self.samples[k // SAMPLE])
        stop = int(self.samples[k // SAMPLE + 1]) if k // SAMPLE + 1 < len(self.samples) else 8 * len(self.high)
        marks = np.unpackbits(self.high[first // 8 : stop // 8 + 1], bitorder="little")[first % 8 :]
        high = first + int(np.flatnonzero(marks)[k % SAMPLE]) - k
        at = k * self.low_bits
        held = int.from_bytes(self.low[at // 8 : (at + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | held >> at % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values at once."""
        marks = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        values = (marks - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        low = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits).reshape(self.count, self.low_bits)
        for b in range(self.low_bits):
            values |= low[:, b].astype(np.uint64) << np.uint64(b)
        return values


def open_folder(path: str):
    """File system and plain path of a folder that Spark names by URI."""
    from pyarrow import fs

    local = re.match(r"(?:file:/*)?(?=/|[^:]*$)", path)
    if local:
        return fs.LocalFileSystem(), "/" + path[local.end() :].lstrip("/") if local.group() else os.path.abspath(path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


class TokenFile:
    """One file of token ids; only the parts that are asked for are read."""

    def __init__(self, path: str):
        system, name = open_folder(path)
        self._file = system.open_input_file(name)
        size = struct.calcsize(TRAILER)
        end = self._file.size() - size
        self.n_docs, self.n_ids, self.n_nameless, self.first_name, *sizes, magic = struct.unpack(TRAILER, self._part(end, size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of token ids")
        at, lists = end - sum(sizes[1:4] + sizes[5:8]), []
        self.width = at // self.n_ids if self.n_ids else 2
        for bits, *parts in (sizes[:4], sizes[4:]):
            held = []
            for n in parts:
                held.append(self._part(at, n))
                at += n
            lists.append(RisingList(self.n_docs, bits, *held))
        self.ends, self._names = lists

    def _part(self, start: int, size: int) -> bytes:
        return self._file.read_at(size, start)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file."""
        return np.frombuffer(self._part(start * self.width, (stop - start) * self.width), f"<u{self.width}").astype("<u4")

    def document(self, k: int) -> np.ndarray:
        """Ids of the k-th document."""
        return self.ids(self.ends[k - 1] if k else 0, self.ends[k])

    def names(self) -> list[int | None]:
        """The documents' own ids; those without one come first."""
        names = self._names.values().astype(np.int64) + np.int64(self.first_name)
        return [None] * self.n_nameless + names[self.n_nameless :].tolist()

    def close(self) -> None:
        self._file.close()


_tokenizers: dict = {}


def _load(path: str):
    """The tokenizer, its model alone for plain words, its form of letters, and the ids of words met so far."""
    if path not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        whole = Tokenizer.from_file(path)
        model = Tokenizer(whole.model)
        model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        _tokenizers[path] = whole, model, {}
    return _tokenizers[path]


def _learn(tokenizer, words: list[str], known: dict[str, bytes]) -> None:
    """Encode each word of a list apart."""
    if words:
        found = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))) * 4
        known.update(zip(words, (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)), strict=True))


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts behind one another, and how many each has.

    The tokenizer drops white space and never joins what it separates, so each
    distinct word is encoded once.  It also takes letters apart from the marks
    behind them and in lower case, so a word is known whatever mark follows it.
    """
    whole, model, known = _load(path)
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    held = list(map(known.get, distinct))
    new = [k for k, ids in enumerate(held) if ids is None]
    # Letters and marks of each new word; anything else goes through the whole tokenizer.
    parts = [(m[1].lower(), m[2]) if (m := PLAIN_WORD.fullmatch(distinct[k])) else (None, distinct[k]) for k in new]
    met: dict[str, bytes] = {}
    _learn(model, list({a for a, _ in parts if a is not None and a not in known}), met)
    _learn(whole, list({b for _, b in parts if b not in known}), met)
    for k, (a, b) in zip(new, parts, strict=True):
        mark = met[b] if b in met else known[b]
        held[k] = mark if a is None else (met[a] if a in met else known[a]) + mark
    if len(known) < KNOWN_WORDS:
        known.update(met)
        known.update((distinct[k], held[k]) for k in new)
    ids, sizes = np.frombuffer(b"".join(held), "<u4"), np.array([len(h) // 4 for h in held], np.int64)
    starts = np.cumsum(sizes) - sizes
    order = coded.indices.to_numpy(zero_copy_only=False)
    n = sizes[order]
    total = np.concatenate([[0], np.cumsum(n)])
    flat = ids[np.repeat(starts[order] - total[:-1], n) + np.arange(total[-1])]
    bounds = total[np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)]
    return flat, np.diff(bounds)


def _encoded(path: str, end: int, width: int, bounds: np.ndarray):
    """Ids of each document and the file it belongs to; documents whose own id is a bound are dealt to all files that may hold it."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seat = 0
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            flat, n = encode_texts(block.column("text"), path)
            ids = np.insert(flat, np.cumsum(n), end).astype(f"<u{width}")
            offsets = np.concatenate([[0], np.cumsum(n + 1)]) * width
            held = pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(ids.tobytes())])
            names = pc.fill_null(block.column("id"), NO_ID).to_numpy()
            low, high = (np.searchsorted(bounds, names, side) for side in ("left", "right"))
            part = low + (seat + np.arange(len(n))) % (high - low + 1)
            seat += len(n)
            yield pa.RecordBatch.from_arrays([block.column("id"), held.cast(pa.binary()), pa.array(part.astype(np.int32))], names=["id", "ids", "part"])

    return rows


def _written(folder: str, width: int):
    """Write a task's documents to a file of its own; a task that runs again writes another one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name, part, n_ids, sizes, names = f"{uuid.uuid4().hex}.tokens", TaskContext.get().partitionId(), 0, [], []
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                for ids in batch.column("ids"):
                    out.write(ids.as_buffer())
                sizes.append(pc.binary_length(batch.column("ids")).to_numpy(zero_copy_only=False).astype(np.int64) // width)
                names.append(batch.column("id"))
            sizes = np.concatenate([*sizes, np.zeros(0, np.int64)])
            held = pa.chunked_array(names, pa.int64())
            known = held.drop_null().to_numpy()
            first = int(known[0]) if len(known) else 0
            ends, own = RisingList.of(np.cumsum(sizes)), RisingList.of(np.concatenate([np.zeros(held.null_count, np.uint64), known.astype(np.uint64) - np.uint64(first % (1 << 64))]))
            parts = [p for values in (ends, own) for p in values.parts()]
            for p in parts:
                out.write(p)
            length = [len(p) for p in parts]
            n_ids = int(sizes.sum())
            out.write(struct.pack(TRAILER, len(sizes), n_ids, held.null_count, first, ends.low_bits, *length[:3], own.low_bits, *length[3:], MAGIC))
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_docs": [len(sizes)], "n_ids": [n_ids]}, pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    return rows


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, end: int = END, n_files: int | None = None) -> DataFrame:
    """Encode all texts and write their ids to new files in ``folder``, in ascending order of the documents' ids.

    ``folder`` must be one that the driver and all executors share.  A document is
    its text's ids and a closing ``end``; a null or empty text is that id alone.
    ``id_column`` holds whole numbers; null ones come first, and rows that repeat
    an id stand next to each other.  Returns a row for each file, with its
    ``path``, ``n_docs``, ``n_ids`` and ``start``, the ids in all files before it;
    only files named there belong to the corpus.  No rows give no documents.
    ``tokenizer`` is a file that every executor can open and that drops white
    space; by default one in ``$TOKENIZER_DIR``.  There are ``n_files`` files, by
    default as many as the session has shuffle partitions.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    width = 2 if max(_load(path)[0].get_vocab_size(), end + 1) <= 1 << 16 else 4
    system, root = open_folder(folder)
    system.create_dir(root)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    n_files = n_files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Bounds from the ids alone, so that texts are read and encoded once.
    key = F.coalesce("id", F.lit(NO_ID))
    bounds = texts.agg(F.percentile_approx(key, [k / n_files for k in range(1, n_files)], 100 * n_files)).first()[0] if n_files > 1 else None
    encoded = texts.mapInArrow(_encoded(path, end, width, np.array(bounds or [], np.int64)), "id long, ids binary, part int")
    sorted_ids = encoded.repartitionById(n_files, "part").sortWithinPartitions("id").select("id", "ids")
    files = cut_lineage(sorted_ids.mapInArrow(_written(folder, width), "part int, name string, n_docs long, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.select(F.concat(F.lit(f"{folder}/"), "name").alias("path"), "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
            file = TokenFile(path)
            ends, names, at, k = file.ends.values().astype(np.int64), file.names(), 0, 0
            while k < file.n_docs:
                stop = max(k + 1, int(np.searchsorted(ends, at + READ_IDS, "right")))
                ids, bounds = file.ids(at, int(ends[stop - 1])).tobytes(), np.concatenate([[at], ends[k:stop]])
                held = pa.Array.from_buffers(pa.large_binary(), stop - k, [None, pa.py_buffer(((bounds - at) * 4).tobytes()), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(names[k:stop], pa.int64()), pa.array(bounds[:-1] + start), held.cast(pa.binary())], names=["id", "start", "ids"])
                at, k = int(ends[stop - 1]), stop
            file.close()


def read_token_files(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """All documents of the listed files: id, ``start`` (ids of all documents before it) and ``ids`` as little-endian 32-bit numbers."""
    tasks = files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "start").repartition(4 * tasks, "path").mapInArrow(_read, "id long, start long, ids binary").withColumnRenamed("id", id_column)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token ids to the shared folder, and what the files then hold of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    files = write_token_files(docs, f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}")
    return read_token_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
