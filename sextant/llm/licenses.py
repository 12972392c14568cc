"""License notices in documents by ordered signature rules.

A text becomes its words in lower case, so punctuation and line breaks don't matter. Rules are
regular expressions over the words, each gated by a keyword: only rules whose keyword occurs in
the text are tried. Where detections overlap, one that lies within another of the same or a
higher priority is dropped.

The rules stand in :mod:`sextant.llm.license_rules`: sentences of the license texts, links,
identifier tags and names. A name is more certain where the words before it grant a license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sextant.llm import license_rules
from sextant.llm.common import kept_in_worker, read_documents

#: Phrases that are always reported under their own label, wherever they stand.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl",
                "all rights reserved": "reserved"}

#: Words that make a name after them a grant, or the value of an identifier tag.
GRANTED = re.compile(r" (?:licen[cs]ed?|released|distributed|redistributed?|available|published|"
                     r"covered|governed|provided)(?: \S+)? under (?:the )?(?:terms )?"
                     r"(?:and conditions )?(?:of )?(?:the |an? )?$")
TAG = " spdx license identifier "
BEFORE = 90


class Rule(NamedTuple):
    """One signature: a text with none of its ``keywords`` is not searched for it."""

    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern
    priority: int
    certainty: float
    is_name: bool


def rules() -> list[Rule]:
    """All rules, highest priority first. Those without a label only suppress others."""
    base = [(label, phrase.split()[-1], phrase) for phrase, label in BASE_PHRASES.items()]
    kinds = ((6, 0.0, [("", *rule) for rule in license_rules.OTHERS]), (5, 1.0, license_rules.TAGGED),
             (4, 0.98, license_rules.TEXTS), (3, 0.9, license_rules.LINKS),
             (2, 0.6, license_rules.NAMES), (1, 0.5, base))
    return [Rule(label, frozenset(keywords.encode().split()),
                 re.compile(rf"(?<= )(?:{wording})(?= )"), priority, certainty, priority == 2)
            for priority, certainty, kind in kinds for label, keywords, wording in kind]


#: Texts without any of these words hold no notice.
KEYWORDS = frozenset().union(*(rule.keywords for rule in rules()))
DELIMITERS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                   for b in range(256))


def detections(padded: str, words: list[bytes]) -> list[tuple[int, int, float, Rule]]:
    """Surviving ``(start, stop, certainty, rule)`` in characters of `` word word ``.

    ``words`` are those of the text. A detection within another of the same or a higher priority
    is dropped; of two that match the same words, the one whose rule comes first stays.
    """
    present = KEYWORDS.intersection(words)
    if not present:
        return []
    found = [(m.start(), m.end(), rule) for rule in kept_in_worker("license rules", rules)
             if not rule.keywords.isdisjoint(present) for m in rule.pattern.finditer(padded)]
    kept = []
    outer: list[tuple[int, int]] = []  # (stop, priority) of detections that may contain later ones
    for start, stop, rule in sorted(found, key=lambda d: (d[0], -d[1], -d[2].priority)):
        outer = [o for o in outer if o[0] > start]
        if rule.label and not any(o[0] >= stop and o[1] >= rule.priority for o in outer):
            before = padded[max(0, start - BEFORE):start] if rule.is_name else ""
            certainty = (1.0 if before.endswith(TAG) else 0.95 if GRANTED.search(before)
                         else rule.certainty)
            kept.append((start, stop, certainty, rule))
        outer.append((stop, rule.priority))
    return kept


def scan(text: str | None) -> dict:
    """Counts, labels, score and detections of one text (see :func:`license_notices`)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(DELIMITERS).split()
    padded = " " + b" ".join(words).decode("utf-8", "replace") + " "
    places, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        at = padded.find(f" {phrase} ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = padded.find(f" {phrase} ", at + 1)
    found = detections(padded, words)
    word_at, seen, upto = {}, 0, 0
    for at in sorted({*places, *(s - 1 for s, *_ in found)}):
        seen += padded.count(" ", upto, at)
        word_at[at], upto = seen, at
    starts = [word_at[p] for p in places]
    return {"n_words": len(words), "n_base": len(places),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {r.label for *_, r in found})),
            "score": max((c for _, _, c, _ in found), default=0.0),
            "notices": [{"label": r.label, "start": word_at[s - 1],
                         "words": padded.count(" ", s, e) + 1, "priority": r.priority}
                        for s, e, _, r in found]}


SCANNED = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
    ("score", pa.float64()), ("notices", pa.list_(pa.struct(
        [("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()),
         ("priority", pa.int64())])))])


def license_notices(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, word and phrase counts, labels, ``score``, ``notices``.

    ``n_base``, ``first_word`` and ``last_word`` are about :data:`BASE_PHRASES`; ``labels`` joins
    their labels and those of all notices; ``score`` is the certainty of the surest notice, 0
    without any. A null text counts as empty. Repeated rows are scanned alike, an empty table
    gives an empty result, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_pylist([scan(t.as_py()) for t in batch.column(1)], SCANNED)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(c.combine_chunks() for c in rows.columns)],
                names=["doc_id", *SCANNED.names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                 "base_labels string, labels string, score double, notices "
                 "array<struct<label:string,start:long,words:long,priority:long>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_notices(read_documents(spark, data_dir))
