"""Secrets in texts: fixed rules, and a character network for what rules miss.

The rules find assigned passwords and tokens, access key ids and long hex strings.
Every long run of key characters is a candidate. A convolutional network scores it
with its surroundings; those that no rule touches and it takes for a secret are added.

The network is trained on labelled findings: made-up ones of many formats, and those
of the corpus, labelled by the rules. Every finding is shown with and without
its surroundings, so the network also learns what a secret looks like on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.char_cnn import CharCnn, train
from tillroll.llm.secret_examples import made_up_examples
from tillroll.llm.words import find_words, mix, slices

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{32}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "model")

KEY_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
BETWEEN = bytes(set(range(256)) - set(KEY_BYTES))
CANDIDATE = 16
BEFORE, PIECE, AFTER = 20, 40, 4
SAMPLE = 4000  # findings of the corpus of each label that the network is trained on, at most
EXAMPLES = 150  # made-up findings of each format
RECALL = 0.98


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all matches of the rules, in code points; kind is an index of KINDS."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if LONG_HEX.search(text):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 32]
    return sorted(found)


class _Candidates:
    """Long runs of key characters in a batch of texts, and what the rules find there."""

    def __init__(self, part: pa.RecordBatch):
        runs = find_words(part.column("text"), BETWEEN)
        long = runs.end - runs.start >= CANDIDATE
        self.data, self.text = runs.data, runs.text_of_word()[long]
        self.start, self.end, self.text_start = runs.start[long], runs.end[long], runs.text_start
        chars = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=chars[1:])
        at = chars[self.text_start[self.text]]
        self.char_start, self.char_end = chars[self.start] - at, chars[self.end] - at
        self.rules = [rule_spans(text) if text else [] for text in part.column("text").to_pylist()]
        self.touched: list[list[slice]] = [[] for _ in self.rules]  # candidates that each span of the rules overlaps
        self.known = np.zeros(len(self.start), bool)
        for i in np.flatnonzero([bool(spans) for spans in self.rules]):
            own = slice(*np.searchsorted(self.text, [i, i + 1]))
            first = own.start + np.searchsorted(self.char_end[own], [begin for begin, _, _ in self.rules[i]], "right")
            last = own.start + np.searchsorted(self.char_start[own], [end for _, _, end in self.rules[i]], "left")
            self.touched[i] = [slice(a, b) for a, b in zip(first, last)]
            for some in self.touched[i]:
                self.known[some] = True

    def codes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each candidate with its surroundings, a long one in several rows; and each row's candidate."""
        pieces = -(-(self.end[chosen] - self.start[chosen]) // PIECE)
        row = np.repeat(chosen, pieces)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = (self.start[row] + turn * PIECE - BEFORE)[:, None] + np.arange(BEFORE + PIECE + AFTER)
        inside = (at >= self.text_start[self.text[row]][:, None]) & (at < self.text_start[self.text[row] + 1][:, None])
        return np.where(inside, self.data[np.clip(at, 0, len(self.data) - 1)] if len(self.data) else 0, 0).astype(np.uint8), row


def rule_labelled_findings(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Candidates of the corpus as rows (codes, is_secret), labelled by the rules.

    At most `sample` of each label, those with the least hashes: a random choice that
    does not depend on how the corpus is partitioned.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _Candidates(part)
            codes, row = found.codes(np.arange(len(found.start)))
            rank = np.zeros(len(codes), np.uint64)
            for k in range(codes.shape[1]):
                rank = mix(rank ^ codes[:, k])
            keep = np.concatenate([np.flatnonzero(found.known[row] == x)[np.argsort(rank[found.known[row] == x])[:sample]] for x in (0, 1)])
            yield pa.record_batch(
                [pa.array(rank[keep].view(np.int64)), pa.array([x.tobytes() for x in codes[keep]], pa.binary()), pa.array(found.known[row][keep])],
                names=["rank", "codes", "is_secret"],
            )

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(label, "rank long, codes binary, is_secret boolean")
    kinds = [rows.where(F.col("is_secret") == x).orderBy("rank", "codes").limit(sample) for x in (True, False)]
    return kinds[0].union(kinds[1]).select("codes", "is_secret")


def made_up_findings(each: int = EXAMPLES, seed: int = 0, leave_out: tuple[str, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Codes and labels of made-up findings, `each` of every format of `secret_examples` but those left out."""
    texts, labels = zip(*made_up_examples(each, seed, leave_out))
    found = _Candidates(pa.record_batch([pa.array(texts)], names=["text"]))
    codes, row = found.codes(np.arange(len(found.start)))
    return codes, np.array(labels)[found.text[row]]


def train_detector(findings: DataFrame | None = None, recall: float = RECALL, leave_out: tuple[str, ...] = ()) -> CharCnn:
    """Network trained on made-up findings and on rows (codes, is_secret).

    Labels may be wrong here and there, as those of `rule_labelled_findings` are for secrets
    that no rule knows: the made-up ones outweigh them. All rows are fetched, so the caller
    bounds them. `leave_out` names made-up formats not to learn.
    """
    codes, labels = made_up_findings(leave_out=leave_out)
    if findings is not None:
        rows = findings.toPandas().drop_duplicates().sort_values("codes")
        codes = np.concatenate([codes, np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(len(rows), codes.shape[1])])
        labels = np.concatenate([labels, rows["is_secret"].to_numpy(bool)])
    bare = codes.copy()
    bare[:, :BEFORE] = 0
    finding = np.tile(np.arange(len(codes)), 2)
    return train(np.concatenate([codes, bare]), np.tile(labels, 2).astype(np.float32), recall, finding)


def find_secrets(docs: DataFrame, detector: CharCnn) -> DataFrame:
    """Spans of secrets in every text, as rows (doc_id, spans).

    `docs` needs doc_id and text; other columns are ignored. Spans are structs of kind,
    start, end (exclusive) and score, in order of start, then kind; places are in code
    points. Kind `model` are runs that no rule touches and the detector takes for a secret.
    The score is the detector's probability, also for what the rules found; it is null where
    they found less than a candidate. Null and empty texts have no spans. Repeated rows are
    scanned one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches):
            found = _Candidates(part)
            codes, row = found.codes(np.arange(len(found.start)))
            score = np.zeros(len(found.start))
            np.maximum.at(score, row, model.scores(codes))
            listed = [
                [(a, kind, b, float(score[some].max()) if some.start < some.stop else None) for (a, kind, b), some in zip(*of_text)]
                for of_text in zip(found.rules, found.touched)
            ]
            for k in np.flatnonzero(~found.known & (score >= model.threshold)):
                listed[found.text[k]].append((int(found.char_start[k]), 3, int(found.char_end[k]), float(score[k])))
            spans = [
                [{"kind": KINDS[kind], "start": a, "end": b, "score": p} for a, kind, b, p in sorted(x, key=lambda s: s[:3])]
                for x in listed
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.record_batch([part.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, spans array<struct<kind string, start long, end long, score double>>")
