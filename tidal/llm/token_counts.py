"""Token counts that follow edits without encoding the whole text again.

A byte-pair tokenizer first cuts text into pre-tokens and encodes each by itself.  Runs of
pre-tokens are the leaves of a segment tree per document whose nodes sum letters and
tokens.  An edit re-encodes from the leaf before it until the new cuts meet an old leaf's
border again; from there on nothing can have changed, and only the sums above are updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidal.llm.store import fresh_name

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary cuts text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where a pre-token ends depends on this many letters after it at most.
LOOKAHEAD = 2
LEAF = 64
REMEMBERED = 500_000
TREE = T.StructType([T.StructField("letters", T.ArrayType(T.LongType())), T.StructField("tokens", T.ArrayType(T.LongType()))])
RECOUNT = T.StructType([*[T.StructField(name, T.LongType()) for name in ("tokens", "reencoded")],
                        T.StructField("text", T.StringType()), T.StructField("tree", TREE)])
Edit = tuple[int, int, str]


class PreTokenCounter:
    """Tokens of single pre-tokens, remembered."""

    def __init__(self, ranks: bytes) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, pre_token: str) -> int:
        found = self.known.get(pre_token)
        if found is None:
            found = len(self.encoding.encode_ordinary(pre_token))
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(pre_token) <= 64:
                self.known[pre_token] = found
        return found


@cache
def counter_of(ranks: bytes) -> PreTokenCounter:
    return PreTokenCounter(ranks)


class TokenTree:
    """Letters and tokens below each node; node 1 is the root, leaves are the last half."""

    def __init__(self, letters: np.ndarray, tokens: np.ndarray) -> None:
        self.letters, self.tokens = letters, tokens

    @classmethod
    def of_leaves(cls, letters: list[int], tokens: list[int]) -> TokenTree:
        size = 1 << max(0, len(letters) - 1).bit_length()
        sums = []
        for leaves in (letters, tokens):
            nodes = np.zeros(2 * size, np.int64)
            nodes[size:size + len(leaves)] = leaves
            level = size
            while level > 1:
                nodes[level // 2:level] = nodes[level:2 * level].reshape(-1, 2).sum(1)
                level //= 2
            sums.append(nodes)
        return cls(*sums)

    @classmethod
    def of_text(cls, text: str, counter: PreTokenCounter) -> TokenTree:
        cuts = counter.pattern.findall(text)
        tokens = np.fromiter(map(counter.count, cuts), np.int64, len(cuts))
        letters = np.fromiter(map(len, cuts), np.int64, len(cuts))
        starts = np.arange(0, max(1, len(cuts)), LEAF)
        if not len(cuts):
            return cls.of_leaves([0], [0])
        return cls.of_leaves(np.add.reduceat(letters, starts).tolist(), np.add.reduceat(tokens, starts).tolist())

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds letter ``place``, and where it starts."""
        node, start, size = 1, 0, len(self.letters) // 2
        while node < size:
            node *= 2
            if place >= start + self.letters[node] and self.letters[node + 1]:
                start += int(self.letters[node])
                node += 1
        return node, start

    def put(self, node: int, letters: int, tokens: int) -> None:
        more, dearer = letters - self.letters[node], tokens - self.tokens[node]
        while node:
            self.letters[node] += more
            self.tokens[node] += dearer
            node //= 2

    def edit(self, text: str, edit: Edit, counter: PreTokenCounter) -> tuple[str, int]:
        """Apply ``edit`` to ``text`` and the sums; the new text and how many letters were re-encoded.

        The touched leaves' content moves into the first of them.
        """
        start, end, replacement = edit
        new = text[:start] + replacement + text[end:]
        node, begin = self.leaf_at(max(0, start - LOOKAHEAD))
        grown = len(replacement) - (end - start)
        last, border = node, begin + int(self.letters[node])
        done, tokens = begin, 0
        for match in counter.pattern.finditer(new, begin):
            tokens += counter.count(match[0])
            done = match.end()
            while border < max(end, done - grown) and border < len(text):
                last += 1
                border += int(self.letters[last])
            if border >= end and done == border + grown:
                break
        for leaf in range(node + 1, last + 1 if done < len(new) else len(self.letters)):
            if self.letters[leaf]:
                self.put(leaf, 0, 0)
        self.put(node, done - begin, tokens)
        return new, done - begin


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def clean_edits(edits: Iterable | None, length: int) -> list[Edit]:
    """Edits from the last to the first, within the text; of overlapping ones the later is left out."""
    found, upto = [], 0
    for edit in sorted(edits if edits is not None else (), key=lambda e: (e["start"], e["end"])):
        start, end = min(edit["start"], length), min(edit["end"], length)
        if upto <= start <= end:
            found.append((start, end, edit["replacement"] or ""))
            upto = end
    return found[::-1]


def with_trees(docs: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``tree``, to be stored beside the text.  A null text has no tokens."""
    ranks = read_ranks(ranks_path)

    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [TokenTree.of_text(t or "", counter_of(ranks)) for t in texts]
        return pd.DataFrame({"letters": [t.letters for t in trees], "tokens": [t.tokens for t in trees]})
    return docs.withColumn(fresh_name(docs, "tree"), build(F.col(text)))


def recount(docs: DataFrame, text: str = "text", tree: str = "tree", edits: str = "edits",
            ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``recounted``: tokens after the edits, letters re-encoded, new text and tree.

    ``edits`` lists ``start``, ``end`` (exclusive, in code points of the old text) and
    ``replacement``.  Null edits leave a text as it is.
    """
    ranks = read_ranks(ranks_path)

    @F.pandas_udf(RECOUNT)
    def apply(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        rows = []
        for content, letters, tokens, change in zip(texts, trees["letters"], trees["tokens"], changes):
            content, sums, reencoded = content or "", TokenTree(letters.copy(), tokens.copy()), 0
            for edit in clean_edits(change, len(content)):
                content, part = sums.edit(content, edit, counter_of(ranks))
                reencoded += part
            rows.append((int(sums.tokens[1]), reencoded, content, {"letters": sums.letters, "tokens": sums.tokens}))
        return pd.DataFrame(rows, columns=RECOUNT.names)
    return docs.withColumn(fresh_name(docs, "recounted"), apply(F.col(text), F.col(tree), F.col(edits)))


def edited_counts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token counts of ``docs`` (``doc_id``, ``text``, ``edits``) before and after their edits.

    ``reencoded`` letters had to be encoded again, out of ``n_chars`` in the new text.  Repeated
    rows are each counted, and a very long text costs no more to edit than a short one.
    """
    own = docs.select("doc_id", "text", "edits")
    done = recount(with_trees(own, ranks_path=ranks_path), ranks_path=ranks_path)
    return done.select("doc_id", F.col("tree.tokens")[1].alias("tokens_before"),
                       F.col("recounted.tokens").alias("tokens_after"), "recounted.reencoded",
                       F.length("recounted.text").alias("n_chars"))
