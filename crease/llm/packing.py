"""Packing tokenized documents into training sequences of several lengths.

Each document fills whole windows of the longest size first. Its rest goes to the
tier of the smallest power of two that holds it. Tiers are packed from long to
short: a rest opens a window of its tier, and the gap is filled with the longest
pieces of shorter tiers that fit, the last one cut to measure. So every sequence
ends exactly at a power of two and none is padded. Sequences of one length are
dealt to step groups of equal size, each to the group with the least attention
work so far.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from crease.llm.tokens import read_encoding
from crease.llm.words import slices
from crease.sources.tables import read_table

WINDOW = 1024
STEP_TOKENS = 64 * WINDOW
OPEN_GROUPS = 4
FULL_POOL = 4096
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "context_size long, step_group long")


class Piece(NamedTuple):
    """Part of a document: its id and number of tokens, where the part starts, and its tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:size]), self._replace(start=self.start + size, ids=self.ids[size:])


class Packer:
    """Packs the documents of one task; holds at most a few thousand unplaced pieces."""

    def __init__(self, window: int, first_id: int) -> None:
        self.window, self.next_sequence, self.next_group = window, first_id, first_id
        self.tiers = [deque() for _ in range(window.bit_length())]
        self.groups: dict[int, list[list[int]]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self.emit([Piece(doc_id, len(ids), start, ids[start : start + self.window])])
        if whole < len(ids):
            self.put(Piece(doc_id, len(ids), whole, ids[whole:]))

    def put(self, piece: Piece) -> None:
        self.tiers[(len(piece.ids) - 1).bit_length()].append(piece)

    def waiting(self) -> int:
        return sum(map(len, self.tiers))

    def pack(self, last: bool = False) -> None:
        """Packs the waiting pieces, longest tier first; without ``last``, stops when the pool is half empty."""
        for tier in range(len(self.tiers) - 1, -1, -1):
            while self.tiers[tier] and (last or self.waiting() > FULL_POOL // 2):
                parts = [self.tiers[tier].popleft()]
                gap = (1 << tier) - len(parts[0].ids)
                while gap and (filler := self.take(gap)):
                    parts.append(filler)
                    gap -= len(filler.ids)
                if gap:
                    self.emit_alone(parts)
                else:
                    self.emit(parts)

    def take(self, gap: int) -> Piece | None:
        """The next piece of the longest tier that surely fits a gap, or else a part of a longer piece."""
        for tier in range(gap.bit_length() - 1, -1, -1):
            if self.tiers[tier]:
                return self.tiers[tier].popleft()
        for waiting in self.tiers[gap.bit_length():]:
            if waiting:
                piece = waiting.popleft()
                if len(piece.ids) <= gap:
                    return piece
                piece, rest = piece.cut(gap)
                self.put(rest)
                return piece
        return None

    def emit_alone(self, parts: list[Piece]) -> None:
        """The task's last pieces, with nothing left to fill their gap: cut into sequences of powers of two."""
        left = sum(len(part.ids) for part in parts)
        while left:
            size = 1 << left.bit_length() - 1
            left -= size
            filled = []
            while size:
                part = parts.pop(0)
                if len(part.ids) > size:
                    part, rest = part.cut(size)
                    parts.insert(0, rest)
                size -= len(part.ids)
                filled.append(part)
            self.emit(filled)

    def emit(self, parts: list[Piece]) -> None:
        size, offset = sum(len(part.ids) for part in parts), 0
        group = self.choose_group(size, sum(len(part.ids) ** 2 for part in parts))
        for part in parts:
            self.rows.append((part.doc_id, part.start, len(part.ids), zlib.crc32(part.ids.tobytes()), part.doc_tokens, self.next_sequence, offset, size, group))
            offset += len(part.ids)
        self.next_sequence += 1

    def choose_group(self, size: int, work: int) -> int:
        """The open step group of this length with the least attention work; a full one closes."""
        open_groups = self.groups.setdefault(size, [])
        if not open_groups:
            for _ in range(OPEN_GROUPS):
                open_groups.append([0, self.next_group, STEP_TOKENS // size])
                self.next_group += 1
        group = min(open_groups)
        group[0] += work
        group[2] -= 1
        if not group[2]:
            open_groups.remove(group)
        return group[1]

    def take_rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * 9
        self.rows = []
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """The pieces of every row of ``docs`` (doc_id, text), and the sequence each lies in.

    ``tokenizer`` is a file of Base64 tokens and ranks that every executor can
    read; ``end_id`` follows each document. ``window``, a power of two, is the
    longest sequence. A null text is an empty one: its end alone. Repeated rows
    are packed each. Sequence and group ids are unique over all tasks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = read_encoding(tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        for batch in slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                packer.add(doc_id, np.append(encode(encoding, text or ""), np.uint32(end_id)))
                if packer.waiting() > FULL_POOL:
                    packer.pack()
            yield packer.take_rows()
        packer.pack(last=True)
        yield packer.take_rows()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, allowed_special="all")


def document_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of up to 1,024 tokens.

    ``tokenizer`` is byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR
    names, unless it is given.
    """
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
