"""Segmenting text into SentencePiece vocabulary pieces, best and next best, and back.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass finds the best
score of every prefix; those scores are exact estimates for an A* search from the end
back, which therefore yields whole segmentations in order of score.  Pieces never span
certain places, such as the start of a word, so the lattice falls apart into short units
that are searched once and remembered; the best segmentations of the text combine theirs.

The ids can differ from those of SentencePiece's own encoder where the model is a BPE one:
that one merges pairs in order of rank, this one finds the cut with the best total score.
Both decode to the same text, and need about as many pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import insort
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from heapq import merge, nsmallest
from itertools import count, islice
from math import inf, log
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidal.llm.store import fresh_name

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Score of a letter without a piece of its own, below the worst piece's.
UNKNOWN_PENALTY = 10.0
# Scores this low mark pieces without a rank of their own, such as runs of spaces; they
# get the worst score, so that one long piece still beats several short ones.
AVOIDED = -1e8
# Follows a unit's last letter; no piece holds it.
END = "\0"
# Searched units that a worker keeps, about 0.5 KB each; more save time and take memory.
REMEMBERED = 500_000
SLICE = 256
BEST = 2
# Where segmentation number ``choice`` (the best is 0) has other pieces than the best: from
# piece ``at`` of the best on, ``pieces`` stand in for ``replaced`` ones.
CHANGE = T.StructType([T.StructField("choice", T.IntegerType()), T.StructField("at", T.IntegerType()),
                       T.StructField("replaced", T.IntegerType()), T.StructField("pieces", T.ArrayType(T.IntegerType()))])
SEGMENTED = T.StructType([T.StructField("pieces", T.ArrayType(T.IntegerType())),
                          T.StructField("scores", T.ArrayType(T.DoubleType())),
                          T.StructField("changes", T.ArrayType(CHANGE)),
                          T.StructField("restored", T.BooleanType())])
Path = tuple[float, tuple[int, ...]]
Change = tuple[int, int, int, list[int]]
# Score and ids of the piece that ends here, if any, and the nodes of further letters.
Node = list


# A unit's best score, its ids (packed), the loss of the next best, and each further choice's loss and ids.
Unit = tuple[float, bytes, float, tuple[tuple[float, bytes], ...]]


class Units(dict):
    """Searched units.  The first ones stay, which holds the frequent ones; long ones are forgotten."""

    def __init__(self, search: Callable[[str], list[Path]], remembered: int) -> None:
        super().__init__()
        self.search, self.remembered = search, remembered

    def __missing__(self, text: str) -> Unit:
        (score, ids), *rest = [(score, array("i", ids).tobytes()) for score, ids in self.search(text)]
        others = tuple((score - other, tail) for other, tail in rest)
        unit = score, ids, others[0][0] if others else inf, others
        if len(self) < self.remembered and len(text) <= 64:
            self[text] = unit
        return unit


def piece_scores(vocabulary: sentencepiece.SentencePieceProcessor, ids: Iterable[int]) -> dict[int, float]:
    """Log-probabilities of pieces.

    A BPE model only ranks its pieces (0, -1, -2 and so on).  Sums of ranks would favour
    many short pieces; a frequency that falls with the rank, as in running text, does not.
    """
    scores = {i: vocabulary.get_score(i) for i in ids}
    if not all(float(score).is_integer() for score in scores.values()):
        return scores
    return {i: -log(2 - score) - 3 if score > AVOIDED else score for i, score in scores.items()}


class PieceLattice:
    """The vocabulary of one model, and the segmentations of units seen so far."""

    def __init__(self, model: bytes, best: int = BEST, remembered: int = REMEMBERED) -> None:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.vocab_size())
        self.texts = [vocabulary.id_to_piece(i) for i in ids]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        self.unknown = vocabulary.unk_id()
        scores = piece_scores(vocabulary, (i for i in ids if not (
            vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))))
        scored = {self.texts[i]: (score, i) for i, score in scores.items()}
        self.longest = max(map(len, scored))
        self.worst = min(score for score, _ in scored.values() if score > AVOIDED) - UNKNOWN_PENALTY
        self.trie: dict[str, Node] = {}
        for piece, (score, i) in scored.items():
            following = self.trie
            for letter in piece:
                node = following.setdefault(letter, [None, {}])
                following = node[1]
            node[0] = max(score, self.worst), (i,)
        single = {i: bytes([byte]) for byte, i in self.bytes.items()}
        self.data = [single.get(i, self.texts[i].replace(SPACE, " ").encode()) for i in ids]
        for letter in list(self.trie):
            self.letter(letter)
        self.best = best
        self.units = Units(self.search, remembered)
        # No piece has a space after another letter; few letters precede punctuation in one.
        inner = any(SPACE in piece.lstrip(SPACE) for piece in scored)
        before = {match[1] for piece in scored for match in re.finditer(rf"(?=(\w)[^\w{SPACE}])", piece)}
        words = rf"{SPACE}*[^{SPACE}]+|{SPACE}+"
        self.words = re.compile(r"(?s:.+)" if inner else words)
        line = "" if any("\n" in piece and piece != "\n" for piece in scored) else r"\n"
        self.parts = self.words if inner else re.compile(
            rf"{SPACE}*[^\w{SPACE}{line}]*\w+|{SPACE}*[^\w{SPACE}{line}]+|{SPACE}+|\n")
        self.joining = re.compile(f"[{re.escape(''.join(sorted(before)))}]") if before else re.compile(r"(?!)")

    def fallback(self, letter: str) -> tuple[int, ...]:
        """The byte pieces of a letter that has no piece, or the unknown piece."""
        data = letter.encode("utf-8", "replace")
        return tuple(self.bytes[b] for b in data) if self.bytes else (self.unknown,)

    def letter(self, letter: str) -> Node:
        """The node of a first letter, which gets a piece if the vocabulary has none for it."""
        node = self.trie.setdefault(letter, [None, {}])
        node[0] = node[0] or (self.worst, self.fallback(letter))
        return node

    def forward(self, unit: str) -> tuple[list[list], list[float]]:
        """Pieces that end at each place (start, score and ids; the best first), and the best
        scores up to each place."""
        lattice: list[list] = [[] for _ in range(len(unit) + 1)]
        prefix = [0.0] + [-inf] * len(unit)
        for start, first in enumerate(unit):
            reached, end = prefix[start], start
            piece, following = self.trie.get(first) or self.letter(first)
            for letter in unit[start + 1:start + self.longest + 1] + END:
                end += 1
                if piece:
                    score, ids = piece
                    if reached + score > prefix[end]:
                        prefix[end] = reached + score
                        lattice[end].insert(0, (start, score, ids))
                    else:
                        lattice[end].append((start, score, ids))
                if letter not in following:
                    break
                piece, following = following[letter]
        return lattice, prefix

    def search(self, unit: str) -> list[Path]:
        """The best segmentations of ``unit``, best first; ties go to the one found first."""
        lattice, prefix = self.forward(unit)
        found, number, missing = [], 0, self.best
        # Estimated loss, number of the path as tie break, position, tail's score and pieces.
        # Estimates are exact, so each open path stands for one whole segmentation of that
        # loss, and only as many as are still missing need to stay open.
        open_paths = [(0.0, 0, len(unit), 0.0, None)]
        while open_paths and missing:
            loss, _, at, tail, rest = open_paths.pop(0)
            missing -= 1
            while at:
                # Go on with the best piece; the others open paths of their own.
                best, *others = lattice[at]
                for start, score, ids in others if missing else ():
                    lost = loss + prefix[at] - prefix[start] - score
                    if len(open_paths) < missing or lost < open_paths[-1][0]:
                        number += 1
                        insort(open_paths, (lost, number, start, tail + score, (ids, rest)))
                        del open_paths[missing:]
                at, score, ids = best
                tail += score
                rest = ids, rest
            ids = []
            while rest:
                ids.extend(rest[0])
                rest = rest[1]
            found.append((tail, tuple(ids)))
        return found

    def segment(self, text: str) -> tuple[list[float], np.ndarray, list[Change]]:
        """Scores of the best segmentations of ``text``, the best one's ids, and how the others differ.

        A second choice differs from the best in the units where that costs least, so only
        as many units as segmentations asked for can take part.  An empty text has one
        segmentation, of no pieces.
        """
        if not text:
            return [0.0], np.zeros(0, np.int32), []
        marked = SPACE + text.replace(" ", SPACE)
        cut = self.words if self.joining.search(text) else self.parts
        scores, packed, losses, others = zip(*map(self.units.__getitem__, cut.findall(marked)))
        total = sum(scores)
        ranked = [(0.0, ())]
        for loss, i in nsmallest(self.best - 1, zip(losses, count())):
            if loss < inf:
                ranked = self.combined(ranked, i, others[i])
        changes = [(choice, len(b"".join(packed[:i])) // 4, len(packed[i]) // 4, np.frombuffer(ids, np.int32).tolist())
                   for choice, (_, changed) in enumerate(ranked) for i, ids in sorted(changed)]
        return [total - lost for lost, _ in ranked], np.frombuffer(b"".join(packed), np.int32), changes

    def combined(self, ranked: list[tuple], unit: int, others: Iterable[tuple[float, bytes]]) -> list[tuple]:
        """The least losses, with the changed units, when ``unit`` may change too.

        Each choice for the unit gives a sorted list, which a heap merges as far as needed.
        """
        def changed(more: float, ids: bytes) -> Iterator[tuple]:
            return ((loss + more, (*changes, (unit, ids))) for loss, changes in ranked)
        return list(islice(merge(ranked, *(changed(*other) for other in others), key=itemgetter(0)), self.best))

    def encode(self, text: str) -> tuple[list[float], list[np.ndarray]]:
        """Scores and ids of the best segmentations of ``text``."""
        scores, ids, changes = self.segment(text)
        return scores, [np.array(changed_pieces(ids.tolist(), changes, choice), np.int32) for choice in range(len(scores))]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; exact unless it held the space mark itself."""
        return b"".join(map(self.data.__getitem__, ids)).decode("utf-8", "replace")[1:]


def changed_pieces(pieces: list[int], changes: Iterable[Change], choice: int) -> list[int]:
    """The ids of segmentation number ``choice``, from those of the best and the changes."""
    found, done = [], 0
    for number, at, replaced, ids in changes:
        if number == choice:
            found += [*pieces[done:at], *ids]
            done = at + replaced
    return found + list(pieces[done:])


@cache
def lattice_of(model: bytes, best: int, remembered: int) -> PieceLattice:
    return PieceLattice(model, best, remembered)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encoder(model: bytes, best: int = BEST, verify: bool = False, remembered: int = REMEMBERED):
    """A column function: the best segmentation's piece ids, the ``best`` highest scores, and
    the changes that make the other segmentations (see :func:`changed_pieces`).

    With ``verify``, ``restored`` says whether decoding the ids gives the text back.  The
    driver reads the model once and ships it with the function.
    """
    @F.pandas_udf(SEGMENTED)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lattice = lattice_of(model, best, remembered)
        for texts in batches:
            # A few documents at a time: their ids take more memory than the texts.
            for at in range(0, len(texts), SLICE):
                rows = []
                for text in texts.iloc[at:at + SLICE]:
                    scores, ids, changes = lattice.segment(text or "")
                    changes = [dict(zip(CHANGE.names, change)) for change in changes]
                    rows.append((ids, scores, changes, lattice.decode(ids.tolist()) == (text or "") if verify else None))
                yield pd.DataFrame(rows, columns=SEGMENTED.names)
    return encode


def decoder(model: bytes):
    """A column function from piece ids back to text; null ids give an empty text."""
    @F.pandas_udf(T.StringType())
    def decode(ids: pd.Series) -> pd.Series:
        lattice = lattice_of(model, BEST, REMEMBERED)
        return ids.map(lambda found: "" if found is None else lattice.decode(found))
    return decode


def with_pieces(docs: DataFrame, text: str = "text", model_path: str | None = None, best: int = BEST,
                verify: bool = False, remembered: int = REMEMBERED) -> tuple[DataFrame, Column]:
    """``docs`` with the segmentation of each text, and its column; null texts have no pieces.

    Repeated rows each get theirs.  Of a very long text only one word at a time is searched;
    its ids are held whole.  ``remembered`` bounds the words that a worker keeps.
    """
    name = fresh_name(docs, "segmented")
    return docs.withColumn(name, encoder(read_model(model_path), best, verify, remembered)(F.col(text))), F.col(name)


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and say whether the text came back.

    ``margin`` is how much worse the second best segmentation scores: a small one marks a
    text whose cut is ambiguous.  It is null where there is only one.  ``changes`` says
    which pieces the second best has in place of the best one's.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found, segmented = with_pieces(docs, model_path=model_path, verify=True)
    scores, pieces = segmented["scores"], segmented["pieces"]
    return found.select(
        "doc_id", pieces.alias("pieces"), F.size(pieces).alias("n_pieces"), scores[0].alias("score"),
        (scores[0] - F.get(scores, F.lit(1))).alias("margin"),
        segmented["changes"].alias("changes"),
        segmented["restored"].alias("restored"))
