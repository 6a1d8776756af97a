"""Token ids of a document table as flat binary files, and a reader for them.

A folder holds shards in ascending order of the documents' keys.  Each shard is
three flat little-endian files: ``.ids`` (unsigned 16- or 32-bit token ids, every
document followed by the end id), ``.offsets`` (64-bit: where each document
begins, and the total) and ``.keys`` (64-bit document keys).  ``manifest`` lists
the finished shards; the sum of the tokens in earlier shards is a shard's base,
so any id of the whole collection can be addressed in a memory-mapped file.

A task that is run again writes new files, and only those in the manifest count.

Defined cases: NULL and empty texts hold the end id alone.  Rows without key come
first, and rows of equal key are ordered by their text's hash; all are kept.  An
empty table gives a manifest without documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.batches import runs, split_words, table
from carelake.session import new_work_dir

END_ID = 2
#: Encoded words that a worker remembers for its next batches.
REMEMBERED = 900_000
MANIFEST = "shard int, file string, width int, n_docs long, n_keyless long, n_tokens long"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names inside a text are ordinary text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, dtype=bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.run = ""

    def _learn(self, words: list[str]) -> None:
        """Encode new words: those of plain letters by the model alone, those of any letters many at a time."""
        kinds = {"plain": [], "letters": [], "other": []}
        for word in words:
            kinds["plain" if word.isascii() and word.isalpha() and word.islower() else "letters" if word.isalpha() else "other"].append(word)
        model = self.tokenizer.model
        for word in kinds["plain"]:
            self.known[word] = np.array([token.id for token in model.tokenize(word)], dtype=self.dtype).tobytes()
        for i in range(0, len(kinds["letters"]), 200):
            block = kinds["letters"][i : i + 200]
            ids = np.array(self.tokenizer.encode(" ".join(block), add_special_tokens=False).ids, dtype=self.dtype)
            last = np.flatnonzero(self.ends[ids]) + 1
            if len(last) == len(block):  # each word ended once, so the ends are the words' bounds
                self.known.update((word, ids[a:b].tobytes()) for word, a, b in zip(block, [0, *last[:-1].tolist()], last.tolist()))
            else:
                kinds["other"] += block
        for i in range(0, len(kinds["other"]), 10_000):
            block = kinds["other"][i : i + 10_000]
            for word, found in zip(block, self.tokenizer.encode_batch_fast(block, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, dtype=self.dtype).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, tokens of each text), the end id included."""
        if not pc.any(pc.match_substring_regex(texts, r"\pM")).as_py():
            # The tokenizer lower-cases, and always cuts between a letter and another character.
            # Doing so here leaves fewer distinct words; accents written apart would join their letter first.
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([^\pL\s])", r"\1 \2")
        bounds, codes, words = split_words(texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([word for word in words if word not in self.known])
        # the end id is one more "word" after the last of each text
        own = [self.known[word] for word in words] + [np.array([END_ID], dtype=self.dtype).tobytes()]
        places = np.insert(codes, bounds[1:], len(words))
        sizes = np.array([len(b) for b in own], dtype=np.int32) // self.dtype.itemsize
        bounds_of = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        spread = pa.ListArray.from_arrays(bounds_of, pa.array(np.frombuffer(b"".join(own), dtype=self.dtype))).take(pa.array(places))
        ids, sizes = spread.values.to_numpy(), sizes[places]
        return ids, np.add.reduceat(sizes, bounds[:-1] + np.arange(len(texts)))


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str, run: str) -> WordEncoder:
    """One encoder for each worker process, kept for later tasks; its words are forgotten when another run begins."""
    name = hash(tokenizer_json)
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = WordEncoder(tokenizer_json)
    encoder = _encoders[name]
    if encoder.run != run:
        encoder.known.clear()
        encoder.run = run
    return encoder


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the shards and return the manifest as read back: shard, file, width, n_docs, n_keyless, n_tokens."""
    spark = docs.sparkSession
    shared, run = spark.sparkContext.broadcast(tokenizer_json), uuid.uuid4().hex
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = [F.col("key").asc_nulls_first(), F.xxhash64("text").asc()]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, run)
        store, base = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(base, recursive=True)
        name = uuid.uuid4().hex
        n_docs = n_keyless = n_tokens = 0
        with store.open_output_stream(f"{base}/{name}.ids") as ids, store.open_output_stream(f"{base}/{name}.offsets") as offsets, store.open_output_stream(f"{base}/{name}.keys") as keys:
            for part in parts:
                for start, length in runs(part.column(1)) if part.num_rows else ():
                    found, counts = encoder.encode(part.column(1).slice(start, length))
                    own = part.column(0).slice(start, length)
                    ids.write(found.tobytes())
                    offsets.write((n_tokens + np.cumsum(counts) - counts).astype("<i8").tobytes())
                    keys.write(own.fill_null(0).to_numpy().astype("<i8").tobytes())
                    n_docs, n_keyless, n_tokens = n_docs + length, n_keyless + own.null_count, n_tokens + int(counts.sum())
            offsets.write(np.array([n_tokens], dtype="<i8").tobytes())
        shard = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": name, "width": encoder.dtype.itemsize, "n_docs": n_docs, "n_keyless": n_keyless, "n_tokens": n_tokens}], manifest_schema)

    manifest_schema = pa.schema([("shard", pa.int32()), ("file", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_keyless", pa.int64()), ("n_tokens", pa.int64())])
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``key``, start (ids of all documents before), n_tokens and ids_crc32 of every document, from the files alone.

    ``ids_crc32`` is the checksum of the ids as 32-bit integers, whatever their width in the file.
    """
    # one row for each shard: the running sum is as small as the list of files
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/manifest").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")

        def values(name: str, dtype: str) -> np.ndarray:
            if isinstance(store, fs.LocalFileSystem):
                return np.memmap(f"{root}/{name}", dtype=dtype, mode="r")
            with store.open_input_file(f"{root}/{name}") as file:
                return np.frombuffer(file.read(), dtype=dtype)

        for shard in (row for part in parts for row in part.to_pylist() if row["n_docs"]):
            ids = values(f"{shard['file']}.ids", f"<u{shard['width']}")
            offsets, keys = values(f"{shard['file']}.offsets", "<i8"), values(f"{shard['file']}.keys", "<i8")
            for first in range(0, len(keys), 20_000):
                at = offsets[first : first + 20_001]
                own = keys[first : first + 20_000]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                keyless = np.arange(first, first + len(own)) < shard["n_keyless"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(own), mask=keyless), pa.array(at[:-1] + shard["base"]), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )

    spread = shards.repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document into token files in the shared work folder, and report each from the files.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = new_work_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_json)
    return read_token_files(spark, folder)
