"""Word-piece counts in linear time, without building the pieces.

The vocabulary is a trie of bytes. Where a word leaves the trie, a failure link leads
to the state in which matching goes on after the longest pieces so far have been
taken, and a stored number says how many those are.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts a task remembers at once.
_REMEMBERED = 300_000


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file, which has a base64 piece and its rank in each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter(dict):
    """``counter[word]`` is the number of pieces that greedy longest match cuts the word into,
    with one space before it.

    Every byte counts as a piece, in the vocabulary or not, so each word has a count.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in [*pieces, *(bytes([b]) for b in range(256))]:
            at = 0
            for byte in piece:
                if byte not in self.next[at]:
                    self.next[at][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                at = self.next[at][byte]
            whole[at] = at > 0
        self.fail, self.popped = [0] * len(whole), [0] * len(whole)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, at in self.next[parent].items():
                queue.append(at)
                if whole[at]:
                    self.fail[at], self.popped[at] = 0, 1
                else:
                    link, popped = self.fail[parent], self.popped[parent]
                    while byte not in self.next[link]:
                        popped += self.popped[link]
                        link = self.fail[link]
                    self.fail[at], self.popped[at] = self.next[link][byte], popped

    def __missing__(self, word: bytes) -> int:
        steps, fail, popped = self.next, self.fail, self.popped
        at = count = 0
        for byte in b" " + word:
            while byte not in steps[at]:
                count += popped[at]
                at = fail[at]
            at = steps[at][byte]
        while at:
            count += popped[at]
            at = fail[at]
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = count
        return count


def token_counts(docs: DataFrame, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, n_tokens``.

    Words stand between ASCII white space and are matched with one space before them,
    as the vocabulary has it. Null, empty and blank texts have none. Repeated rows come
    back repeated; other columns are ignored. An empty table gives an empty result.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(pieces_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = PieceCounter(pieces.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1).cast(pa.binary()):
                own = (text.as_py() or b"").split()
                words.append(len(own))
                tokens.append(sum(map(pieces_of.__getitem__, own)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def default_pieces() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
