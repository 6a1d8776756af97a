"""Byte-level BPE encoding and decoding with recursive SQL inside each partition.

A text is split by the vocabulary's pattern.  The distinct pieces of a batch go
into DuckDB as rows of (piece, position, token); a recursive query joins
neighbouring tokens to the merge table and contracts the leftmost pair of lowest
rank in every piece until no pair can merge.  Decoding joins tokens to their
bytes and aggregates them in order.

Defined cases: NULL and empty texts have no tokens and decode to nothing.
Repeated rows are encoded alike and all kept.  An empty table gives an empty
result.  The time for one piece grows with the square of its length, so a single
word of a hundred thousand letters is slow, though right.
"""

from __future__ import annotations

import base64
import os
import tempfile
import uuid
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from carelake.llm.batches import add_columns, table

#: The split pattern of the vocabulary, white space as Unicode defines it.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
CUT = "\x1f"
#: Before a space or line break that follows other characters, a new piece begins in every text.
BEFORE_SPACE = r"([^\s\pZ\x0b\x1c-\x1f\x{85}])([ \n])"
BLOCK_PIECES = 40_000
#: Encoded pieces that a worker remembers for its next batches.
REMEMBERED = 800_000
FIELDS = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())]

ENCODE_SQL = """
WITH RECURSIVE tokens(piece, spot, token, next_token, next_spot, done) AS (
  SELECT piece, spot, token, next_token, next_spot, false FROM start
  UNION ALL
  SELECT * FROM (
    WITH pairs AS MATERIALIZED (
      SELECT piece, spot, token, next_token, next_spot, ranked + spot AS merge
      FROM tokens LEFT JOIN merges ON pair = (token::BIGINT << 32) | next_token
      WHERE NOT done),
    lowest AS (SELECT piece, min(merge) AS merge FROM pairs GROUP BY piece),
    chosen AS MATERIALIZED (
      SELECT l.piece, (l.merge >> 32)::INT AS merged, (l.merge & 4294967295)::INT AS place,
             first.next_spot AS gone, second.next_token, second.next_spot
      FROM lowest l
      LEFT JOIN pairs first ON first.spot = (l.merge & 4294967295)::INT
      LEFT JOIN pairs second ON second.spot = first.next_spot)
    SELECT p.piece, p.spot,
           CASE WHEN p.spot = c.place THEN c.merged ELSE p.token END,
           CASE WHEN p.spot = c.place THEN c.next_token WHEN p.next_spot = c.place THEN c.merged ELSE p.next_token END,
           CASE WHEN p.spot = c.place THEN c.next_spot ELSE p.next_spot END,
           c.merged IS NULL
    FROM pairs p JOIN chosen c ON p.piece = c.piece
    WHERE c.merged IS NULL OR p.spot <> c.gone))
SELECT piece, token FROM tokens WHERE done ORDER BY spot
"""

DECODE_SQL = "SELECT string_agg(bytes, '' ORDER BY spot) AS bytes FROM runs JOIN vocabulary USING (token) GROUP BY run ORDER BY run"


@dataclass(frozen=True)
class Ranks:
    """The vocabulary in order of rank; a token's id is its rank."""

    tokens: list[bytes]

    @classmethod
    def read(cls, path: str) -> Ranks:
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranks[i] for i in range(len(ranks))])


def _ragged(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


class Coder:
    """Encodes and decodes in one private in-memory database."""

    def __init__(self, ranks: Ranks):
        rank = {token: i for i, token in enumerate(ranks.tokens)}
        merges = [
            (rank[token[:i]] << 32 | rank[token[i:]], merged << 32)
            for merged, token in enumerate(ranks.tokens)
            for i in range(1, len(token))
            if token[:i] in rank and token[i:] in rank
        ]
        self.single = np.array([rank[bytes([i])] for i in range(256)], dtype=np.int32)
        self.spaced = np.array([token[:1] == b" " for token in ranks.tokens])
        self.known: dict[str, bytes] = {}
        self.run = ""
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "350MB", "temp_directory": tempfile.gettempdir()})
        self._fill("merges", pa.table({"pair": [m[0] for m in merges], "ranked": [m[1] for m in merges]}))
        self._fill("vocabulary", pa.table({"token": pa.array(range(len(rank)), pa.int32()), "bytes": [t.hex() for t in ranks.tokens]}))

    def _fill(self, name: str, rows: pa.Table) -> None:
        self.db.register("given", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _query(self, name: str, rows: pa.Table, sql: str) -> pa.Table:
        self.db.register(name, rows)
        out = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return out

    def _learn(self, pieces: list[str]) -> None:
        spelled = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        sizes = np.array([len(s) for s in spelled])
        token = self.single[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        at = np.arange(len(token), dtype=np.int32)
        last = np.zeros(len(token), dtype=bool)
        last[np.cumsum(sizes) - 1] = True
        start = {
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes),
            "spot": at,
            "token": token,
            "next_token": pa.array(np.roll(token, -1), mask=last),
            "next_spot": pa.array(at + 1, mask=last),
        }
        out = self._query("start", pa.table(start), ENCODE_SQL)
        ends = np.cumsum(np.bincount(out["piece"].to_numpy(), minlength=len(pieces))) * 4
        ids = out["token"].to_numpy().astype("<i4").tobytes()
        self.known.update((piece, ids[a:b]) for piece, a, b in zip(pieces, [0, *ends[:-1].tolist()], ends.tolist()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if pc.any(pc.match_substring(texts, CUT)).as_py():
            parts = pa.ListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int32()), texts)
        else:
            parts = pc.split_pattern(pc.replace_substring_regex(texts, BEFORE_SPACE, rf"\1{CUT}\2"), CUT)
        coded = parts.flatten().dictionary_encode()
        split = [PATTERN.findall(part) for part in coded.dictionary.to_pylist()]
        pieces = list(dict.fromkeys(piece for own in split for piece in own))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [piece for piece in pieces if piece not in self.known]
        for i in range(0, len(new), BLOCK_PIECES):
            self._learn(new[i : i + BLOCK_PIECES])
        by_part = [b"".join([self.known[piece] for piece in own]) for own in split]
        distinct = _ragged(np.array([len(b) // 4 for b in by_part], dtype=np.int64), np.frombuffer(b"".join(by_part), dtype="<i4"))
        spread = distinct.take(coded.indices)
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(spread.offsets.to_numpy()[offsets], pa.int32()), spread.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each row's tokens; runs of tokens from one leading space to the next are decoded once."""
        token, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
        if not len(token):
            return pa.array([b""] * len(ids), pa.binary())
        begins = self.spaced[token]
        begins[bounds[:-1][bounds[:-1] < len(token)]] = True
        starts = np.flatnonzero(begins)
        offsets = np.append(starts, len(token)).astype(np.int32) * 4
        runs = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(token.astype("<i4"))]).dictionary_encode()
        spelled = []
        for i in range(0, len(runs.dictionary), BLOCK_PIECES):
            block = runs.dictionary[i : i + BLOCK_PIECES]
            sizes = pc.binary_length(block).to_numpy() // 4
            own = np.frombuffer(b"".join(block.to_pylist()), dtype="<i4")
            rows = {"run": np.repeat(np.arange(len(block)), sizes), "spot": np.arange(len(own)), "token": own}
            spelled += [bytes.fromhex(x) for x in self._query("runs", pa.table(rows), DECODE_SQL)["bytes"].to_pylist()]
        flat = pa.array(spelled, pa.binary()).take(runs.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, bounds), pa.int32()), flat), b"")


_coders: dict[int, Coder] = {}


def _coder(ranks: Ranks, run: str) -> Coder:
    """One coder for each worker process and vocabulary, kept for later tasks; its pieces are forgotten when another run begins."""
    name = hash(tuple(ranks.tokens))
    if name not in _coders:
        _coders.clear()
        _coders[name] = Coder(ranks)
    coder = _coders[name]
    if coder.run != run:
        coder.known.clear()
        coder.run = run
    return coder


def round_trip(docs: DataFrame, ranks: Ranks, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the tokens of each whole text, and ``decoded``, the bytes those ids stand for."""
    shared, run = docs.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def make():
        coder = _coder(shared.value, run)

        def both(texts: pa.Array) -> list[pa.Array]:
            ids = coder.encode(texts)
            return [ids, coder.decode(ids)]

        return both

    return add_columns(docs, text, FIELDS, make, keep)


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    ``ranks_path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = Ranks.read(ranks_path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return round_trip(table(spark, data_dir, "documents"), ranks, keep=["doc_id"]).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
