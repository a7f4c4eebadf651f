"""Personal data in texts: fixed patterns, and a learnt tagger for the ways people disguise them.

Email addresses, IP addresses, card and phone numbers in their plain forms are
always reported. A character tagger learns from labelled spans what they look
like when written otherwise, as in "name (at) host dot com"; what it finds
besides the plain ones is reported if it still holds what its kind must hold.

All kinds contain a digit or an at sign, so only the windows around those are
read by the tagger, in every text and over its whole length.

Defined results: a null text is empty and has no spans; repeated rows are read
one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.tagger import WINDOW, Tagger, char_classes
from kvartal.llm.text import byte_set, flat_bytes, owners, text_slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARKS = re.compile(r"[0-9@]|[\[(]\s?at\s?[\])]", re.IGNORECASE)
SAMPLE_TEXTS = 200
EXAMPLES = 4000

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in re.findall("[0-9]+", text)]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def plain_spans(text: str) -> list[Span]:
    """The plain forms, leftmost and without overlap within a kind."""
    found, done = [], 0
    for at in re.finditer("@", text):
        # Looking back from each at sign keeps long words without one cheap.
        before = text[done : at.start()]
        start = at.start() - len(before) + len(before.rstrip(LOCAL))
        if start < at.start() and (host := HOST.match(text, at.end())):
            done = host.end()
            found.append((start, done, "email"))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if _is_ip(m[0])]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if _is_card(_digits(m[0]))]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def holds(kind: str, text: str) -> bool:
    """Whether a tagged string has what its kind must have, in whatever spelling."""
    digits = _digits(text)
    if kind == "email":
        return bool(re.search(r"[A-Za-z0-9]\s?(@|[\[(]\s?at\s?[\])])\s?[A-Za-z0-9-]+\s?(\.|[\[(]\s?dot\s?[\])]|dot )\s?[A-Za-z]{2}", text, re.IGNORECASE))
    if kind == "ip":
        return _is_ip(text)
    if kind == "card":
        return _is_card(digits)
    return 9 <= len(digits) <= 15 and len(re.findall(r"[0-9]+", text)) >= 3 and not re.search("[A-Za-z]", text)


def invented_span(rng: np.random.Generator) -> tuple[str, str]:
    """An invented value and its kind, in a plain or disguised form; kind "" is a number that is no personal data."""
    pick = lambda *options: options[rng.integers(len(options))]
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(rng.choice(list("abcdefghijklmnoprstuvwz"), rng.integers(2, 9)))
    kind = pick(*KINDS, "")
    if kind == "email":
        at, dot = pick(("@", "."), ("@", "."), (" @ ", "."), ("(at)", "."), (" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "."))
        host = dot.join([word() + pick("", number(1)), *([word()] if rng.random() < 0.4 else []), pick("com", "org", "net", "de", "example")])
        return word() + pick("", ".", "_") + pick(word(), number(2)) + at + host, kind
    if kind == "ip":
        return pick(".", ".", " . ", "[.]", "-").join(map(str, rng.integers(0, 256, 4))), kind
    if kind == "card":
        digits = number(15)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d))
        return pick("", " ", "-", ".", " - ").join([digits] if rng.random() < 0.3 else [digits[i : i + 4] for i in range(0, 16, 4)]), kind
    if kind == "phone":
        a, b, c = number(3), number(3), number(4)
        return pick(f"+{pick('1', '44', '49')} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"00{pick('1', '44', '49')} {a} {b} {c}", f"{a}.{b}.{c}"), kind
    return pick(number(1), number(4), f"{number(1)}.{number(1)}", f"20{number(2)}-0{rng.integers(1, 10)}-1{number(1)}", f"{number(2)},{number(3)}", number(rng.integers(5, 12)), f"{number(1)}.{number(1)}.{number(2)}"), ""


def labelled_windows(texts: list[str], n: int = EXAMPLES, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the given texts with invented values put in, as character classes and tags."""
    rng = np.random.default_rng(seed)
    whole = " ".join(t[:20_000] for t in texts) or " "
    chars, tags = np.zeros((n, WINDOW), np.int64), np.zeros((n, WINDOW), np.int64)
    for k in range(n):
        at = int(rng.integers(max(1, len(whole) - WINDOW)))
        text = re.sub("[0-9@]", "", whole[at : at + WINDOW])
        marks = [0] * len(text)
        for _ in range(rng.integers(1, 3)):
            value, kind = invented_span(rng)
            tag = 1 + 2 * KINDS.index(kind) if kind else 0
            put = int(rng.integers(len(text) + 1))
            text = f"{text[:put]} {value} {text[put:]}"
            marks = [*marks[:put], 0, tag, *[tag + bool(tag)] * (len(value) - 1), 0, *marks[put:]]
        cut = int(rng.integers(max(1, len(text) - WINDOW + 1)))
        part = char_classes(text[cut : cut + WINDOW])
        chars[k, : len(part)], tags[k, : len(part)] = part, marks[cut : cut + WINDOW]
    return chars, tags


def train(texts: list[str], steps: int = 300) -> Tagger:
    return Tagger(1 + 2 * len(KINDS)).fit(*labelled_windows(texts), steps=steps)


def tagged_spans(tags: np.ndarray) -> list[Span]:
    """Spans of one kind's tags; a beginning tag starts a new span."""
    kind = (tags + 1) // 2
    new = np.flatnonzero((kind > 0) & ((np.diff(kind, prepend=0) != 0) | (tags % 2 == 1)))
    ends = np.flatnonzero(np.diff(np.append(kind, 0)) != 0) + 1
    starts_after = np.append(new, len(tags))[1:]
    return [(int(s), int(min(ends[np.searchsorted(ends, s, side="right")], n)), KINDS[kind[s] - 1]) for s, n in zip(new, starts_after, strict=True)]


def all_spans(text: str, tags: np.ndarray) -> list[tuple[int, int, str, bool]]:
    """The plain spans, and the tagged ones that touch none of them, each with whether it is plain, by start and then kind."""
    plain = plain_spans(text)
    covered = np.zeros(len(text) + 1, bool)
    for start, end, _ in plain:
        covered[start:end] = True
    more = [(s, e, k, False) for s, e, k in tagged_spans(tags) if not covered[s:e].any() and holds(k, text[s:e])]
    return sorted([(*x, True) for x in plain] + more, key=lambda x: (x[0], KINDS.index(x[2])))


def train_on(docs: DataFrame, text: str = "text", sample: int = SAMPLE_TEXTS) -> Tagger:
    """A tagger trained on invented values within the style of `sample` texts, chosen by their hash.

    Of each text the first 20,000 characters serve as an example of style.

    The training runs in one task, where numpy keeps to the cores of the task.
    """
    some = docs.filter(F.length(text) > 0).select(F.substring(text, 1, 20_000).alias("text")).orderBy(F.xxhash64("text"), "text").limit(sample)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [t for batch in batches for t in batch.column("text").to_pylist()]
        for name, weight in train(texts).weights.items():
            columns = [pa.array([name]), pa.array([list(weight.shape)], pa.list_(pa.int64())), pa.array([weight.astype("<f4").tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, ["name", "shape", "weight"])

    tagger = Tagger(1 + 2 * len(KINDS))
    for row in some.coalesce(1).mapInArrow(fit, "name string, shape array<long>, weight binary").collect():
        tagger.weights[row["name"]] = np.frombuffer(row["weight"], "<f4").reshape(row["shape"])
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and `spans`, an array of (start, end, kind, plain) in code points."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("plain", pa.bool_())]))
    marks = byte_set(b"0123456789@")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = flat_bytes(part.column("text"))
            spelt = re.finditer(rb"[\[(]\s?at\s?[\])]", data.tobytes(), re.IGNORECASE)
            at = np.concatenate([np.flatnonzero(marks[data]), np.fromiter((m.start() for m in spelt), np.int64)])
            some = np.unique(owners(at, offsets)).tolist()
            texts = [part.column("text")[i].as_py() for i in some]
            tags = tagger.tag(texts, [np.array([m.start() for m in MARKS.finditer(t)]) for t in texts])
            found: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for i, t, tagged in zip(some, texts, tags, strict=True):
                found[i] = [{"start": s, "end": e, "kind": k, "plain": p} for s, e, k, p in all_spans(t, tagged)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, span)], ["id", "spans"])

    kind = docs.schema[id].dataType.simpleString()
    narrow = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return narrow.mapInArrow(scan, f"id {kind}, spans array<struct<start:int,end:int,kind:string,plain:boolean>>").withColumnRenamed("id", id)
