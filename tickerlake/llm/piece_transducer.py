"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer reads characters and writes pieces. Its states are the last
piece written. The normaliser puts a space in front and turns spaces into the
mark that pieces have for them; a character that no piece holds leaves as its
bytes. An arc from one piece to the next has weight 0, or infinite weight if
the vocabulary's merges would have joined the two across their boundary.
Composing it with a text gives a lattice whose shortest path in the tropical
semiring is the text's encoding by byte-pair merges: it is the only path of
finite weight. No piece goes on past the end of a word, so each distinct word
is composed once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.shared import slices

SPACE = "▁"
#: Distinct words, and pairs of pieces, that a Python worker remembers.
WORD_CACHE = 500_000
PAIR_CACHE = 1_000_000
#: Spaces and the word after them.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceTransducer:
    """Compiled from a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback can be compiled")
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave characters and white space as they are can be compiled")
        self.prefix = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        kinds = type(spec.pieces[0])
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.octets = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.longest = max(map(len, self.ids), default=1)
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece goes on past the end of a word")
        self.output = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE
                       else p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b""
                       for p in spec.pieces]
        self._pairs: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._known_edges: dict[str, tuple[list, list] | None] = {}

    def _spines(self, piece: str) -> tuple[list, list] | None:
        """What stands at the left and right edge of a piece while it is merged.

        Merges take the best score first, and the leftmost among equals. Each
        part comes with the scores of the merges that made and that absorbed
        it. None if the piece's characters don't merge into it.
        """
        parts = list(piece)
        made = [np.inf] * len(parts)
        left, right = [], []
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                return None
            at = joined.index(best)
            if at == 0:
                left.append((parts[0], made[0], best))
            if at == len(parts) - 2:
                right.append((parts[-1], made[-1], best))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            made[at:at + 2] = [best]
        last = (piece, made[0], -np.inf)
        return [*left, last], [*right, last]

    def _edges(self, piece: str) -> tuple[list, list] | None:
        if piece not in self._known_edges:
            self._known_edges[piece] = self._spines(piece)
        return self._known_edges[piece]

    def _follows(self, left: str, right: str) -> bool:
        """Whether the arc between two pieces has finite weight; from "", whether a text can begin so.

        The weight is infinite if a part at the end of the left piece and one
        at the start of the right piece stood side by side and had a better
        merge than those that absorbed them.
        """
        if len(self._pairs) >= PAIR_CACHE:
            self._pairs.clear()
        edges = self._edges(right)
        free = edges is not None
        if free and left:
            for a, a_made, a_gone in self._edges(left)[1]:
                for b, b_made, b_gone in edges[0]:
                    score = self.scores.get(a + b)
                    if (score is not None and a_made >= b_gone and b_made > a_gone
                            and score > a_gone and score >= b_gone):
                        free = False
        self._pairs[left, right] = free
        return free

    def shortest_path(self, word: str) -> list[str]:
        """Pieces of the one path through a word's lattice that has finite weight.

        As no other path can be shorter, the search goes depth first, long
        pieces first, and never enters a state twice that leads nowhere.
        """
        ids, pairs, size = self.ids, self._pairs, len(word)
        path: list[str] = []
        dead: set[tuple[int, str]] = set()
        start, last, length = 0, "", min(size, self.longest)
        while start < size:
            while length:
                piece = word[start:start + length]
                if piece in ids or length == 1:
                    free = pairs.get((last, piece))
                    if free is None:
                        free = self._follows(last, piece)
                    if free and (start + length, piece) not in dead:
                        break
                length -= 1
            if length:
                path.append(piece)
                start, last = start + length, piece
                length = min(size - start, self.longest)
            else:
                dead.add((start, last))
                length = len(path.pop())
                start, last = start - length, path[-1] if path else ""
                length -= 1
        return path

    def _encode_word(self, word: str) -> bytes:
        out = array("i")
        for piece in self.shortest_path(word):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.octets[x] for x in piece.encode())
        return out.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; none for an empty one."""
        if not text:
            return np.empty(0, np.int32)
        words = WORD.findall(self.prefix + text.replace(" ", SPACE))
        known = self._words
        for word in set(words).difference(known):
            if len(known) >= WORD_CACHE:
                known.clear()
            known[word] = self._encode_word(word)
        try:
            return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
        except KeyError:  # the cache was emptied on the way
            return np.frombuffer(b"".join([known.get(x) or self._encode_word(x) for x in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that are no UTF-8 are replaced."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_compiled: dict[int, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    key = hash(model)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = PieceTransducer(model)
    return _compiled[key]


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its piece ids.

    A null or empty text has no ids. ``round_trip`` tells whether decoding the
    ids gives the text back (empty for null). Rows that repeat an id are all
    returned; other columns are ignored.

    Columns: the id, ``ids``, ``n_ids``, ``round_trip``.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = _transducer(model)
        for frame in frames:
            done = 0
            for texts in slices(frame["text"]):
                ids = [transducer.encode(x) for x in texts]
                yield pd.DataFrame({"id": frame["id"].iloc[done:done + len(texts)].array, "ids": ids,
                                    "n_ids": [len(x) for x in ids],
                                    "round_trip": [transducer.decode(x) == y for x, y in zip(ids, texts)]})
                done += len(texts)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(encode, "id long, ids array<int>, n_ids long, round_trip boolean")
            .withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per document with the ``text`` its piece ids stand for; null ids are an empty text."""
    with open(model_file, "rb") as f:
        model = f.read()

    def decode(column: pd.Series) -> pd.Series:
        transducer = _transducer(model)
        return pd.Series(["" if x is None else transducer.decode(np.asarray(x, np.int32)) for x in column],
                         dtype=object)

    return encoded.select(F.col(id_col), F.pandas_udf(decode, "string")(F.col(ids_col)).alias("text"))
