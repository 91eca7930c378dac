"""Personal data in texts: fixed patterns, plus spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers
follow fixed patterns and are always reported. Other candidates (number groups
and names after a title) get votes of +1, -1 or 0 from three labelers: their
shape, a gazetteer of the words beside them, and the words before them.
Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is, and a logistic classifier learns from the resulting
probabilities which candidates to report.

The corpus is only counted by vote and feature (at most 27 x ``FEATURES``
combinations), so what reaches the driver does not grow with it. Positions are
in code points, ends exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# After a match no digit follows, so a match never begins inside a row of digits.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Candidates for the labelers, and what these look for.
TITLE = r"(?:Mrs?|Ms|Dr|Herr|Frau|Sra?|Mme)"
CANDIDATE = re.compile(rf"(?<![0-9A-Za-z.,-])(?:\(?[0-9][0-9() ./-]{{5,40}}[0-9]|{TITLE}\. ?[^\W\d_]{{2,40}})(?![0-9A-Za-z])")
SHAPE = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3,5}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}|[^0-9].*[a-z]")
OTHER_SHAPE = re.compile(r"[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}|[0-9]+\.[0-9]+|[0-9]{1,3}(?: [0-9]{3})+")
PERSONAL_WORDS = {"phone", "tel", "telefon", "teléfono", "téléphone", "mobile", "mobil", "fax", "call", "ssn", "contact",
                  "passport", "born", "name", "patient", "customer", "account", "signed", "dear"}
OTHER_WORDS = {"version", "page", "isbn", "issn", "doi", "order", "invoice", "part", "model", "figure", "table", "no", "nr"}
NEAR_PERSON = {"mr", "mrs", "ms", "dr", "herr", "frau", "sr", "sra", "mme", "anna", "david", "john", "laura", "maria",
               "marie", "michael", "paul", "peter", "sarah", "thomas"}
NEAR_THING = {"km", "kg", "usd", "eur", "mm", "ml", "percent", "units", "pcs", "bytes", "years"}
FEATURES = 64
ACCEPT = 0.9


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ signs so that long words cost one look each."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        size = len(before) - len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if size else None
        if found:
            yield at - size, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, by kind and then start."""
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[tuple[int, int, int], int, int, int]]:
    """(votes, feature, start, end) of the candidates outside the spans already taken."""
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if any(a < end and start < b for _, a, b in taken):
            continue
        before = re.findall(r"[^\W\d_]+", text[max(0, start - 40):start].lower())[-4:]
        beside = {*before[-1:], *re.findall(r"[^\W\d_]+", text[end:end + 20].lower())[:1]}
        shape = -1 if OTHER_SHAPE.fullmatch(m[0]) else int(bool(SHAPE.fullmatch(m[0])))
        near = int(bool(beside & NEAR_PERSON or m[0][0].isalpha())) - int(bool(beside & NEAR_THING))
        context = int(bool(PERSONAL_WORDS.intersection(before))) - int(bool(OTHER_WORDS.intersection(before)))
        digits = sum(map(str.isdigit, m[0]))
        feature = min(digits, 15) * 4 + 2 * (" " in m[0]) + ("-" in m[0] or "(" in m[0])
        yield (shape, near, context), feature, start, end


def label_reliability(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """(accuracy of each labeler, probability of each row of votes) by expectation-maximisation.

    A 0 is no vote. The share of personal data starts at, and never exceeds, one half.
    """
    accuracy, share = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(accuracy / (1 - accuracy))
        probability = 1 / (1 + np.exp(-odds))
        right = np.where(votes > 0, probability[:, None], 1 - probability[:, None]) * (votes != 0)
        cast = (votes != 0) * weight[:, None]
        accuracy = np.clip(((right * weight[:, None]).sum(0) + 8) / (cast.sum(0) + 10), 0.55, 0.99)
        share = np.clip((probability * weight).sum() / weight.sum(), 0.001, 0.5)
    return accuracy, probability


def _columns(votes: np.ndarray, features: np.ndarray) -> np.ndarray:
    digits, flags = features // 4, features % 4
    return np.column_stack([votes, digits / 15, flags & 1, flags >> 1, np.ones(len(votes))]).astype(float)


def train_classifier(counts: Counter, rounds: int = 300) -> set[tuple]:
    """The (votes, feature) combinations to report, learned from how often each occurs."""
    if not counts:
        return set()
    votes = np.array([v for v, _ in counts], float)
    features, weight = np.array([f for _, f in counts]), np.array(list(counts.values()), float)
    _, target = label_reliability(votes, weight)
    x, w = _columns(votes, features), np.zeros(7)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (target - p)) / weight.sum() - 1e-4 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x / weight.sum() + 1e-3 * np.eye(7)
        w = w + np.clip(np.linalg.solve(curve, slope), -1, 1)
    # A report needs the classifier and more labelers in favour than against.
    good = (1 / (1 + np.exp(-x @ w)) >= ACCEPT) & (votes.sum(1) >= 2)
    return {key for key, accepted in zip(counts, good) if accepted}


def learn(docs: DataFrame, text: str = "text") -> set[tuple]:
    """Count every candidate of the corpus by votes and feature, and train on the counts."""

    def count(batches):
        seen: Counter = Counter()
        for rows in batches:
            for body in rows.column(0).to_pylist():
                seen.update((votes, feature) for votes, feature, _, _ in candidates(body or "", base_spans(body or "")))
        keys = list(seen)
        yield pa.RecordBatch.from_arrays([pa.array([list(v) for v, _ in keys], pa.list_(pa.int32())),
                                          pa.array([f for _, f in keys], pa.int32()), pa.array(list(seen.values()), pa.int64())],
                                         ["votes", "feature", "n"])

    found = docs.select(docs[text]).mapInArrow(count, "votes array<int>, feature int, n long")
    rows = found.groupBy("votes", "feature").agg(F.sum("n").alias("n")).collect()
    return train_classifier(Counter({(tuple(r.votes), r.feature): r.n for r in sorted(rows)}))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, added) per row: arrays of (kind, start, end); ``added`` holds what the classifier reports."""
    accepted = learn(docs, text)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches):
        for rows in batches:
            base, added = [], []
            for body in rows.column("text").to_pylist():
                spans = base_spans(body or "")
                base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                added.append([{"kind": "name" if body[start].isalpha() else "number", "start": start, "end": end}
                              for votes, feature, start, end in candidates(body or "", spans) if (votes, feature) in accepted])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(base, span), pa.array(added, span)],
                                             ["doc_id", "base", "added"])

    kind = "array<struct<kind:string,start:int,end:int>>"
    plain = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return plain.mapInArrow(find, f"doc_id long, base {kind}, added {kind}")


def personal_data_report(spark, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def joined(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in KINDS], F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.concat("base", "added")).alias("spans"))
