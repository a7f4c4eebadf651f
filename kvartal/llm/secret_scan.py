"""Secrets in texts: known shapes, and random strings that a tokenizer finds hard to shorten.

Three shapes are always reported: values assigned to a name like `password`,
cloud access keys, and long runs of hex digits. Beyond these, a string that a
byte-pair vocabulary splits into pieces of few characters is unlike anything
people write, so it is reported as `random`, unless it is a digest or an
identifier of a known form.

Texts are scanned as one flat byte array per slice, which finds the few that
hold a candidate; only those are matched one by one.

Defined results: a null text is empty and has no spans; repeated rows are
scanned one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvartal.llm.text import byte_set, flat_bytes, owners, runs, text_slices, tokenizer_file

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 6, 20, 24

# Strings of a known form: digests in hex of 32, 40, 56, 64, 96 or 128 digits; UUIDs; plain numbers.
KNOWN = r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_.=-]+)"
MIN_RANDOM = 20
MAX_CHARS_PER_TOKEN = 2.0

# How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_encoding(path: str):
    """The encoding of a rank file: lines of a base64 token and its rank."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, encode, max_ratio: float = MAX_CHARS_PER_TOKEN) -> bool:
    """Whether `string` looks drawn at random: letters mixed with digits, few characters per token, no known form."""
    if not (re.search("[0-9]", string) and re.search("[A-Za-z]", string)) or re.fullmatch(KNOWN, string):
        return False
    return len(string) < max_ratio * len(encode(string))


def secret_spans(text: str, encode) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, in code points with the end exclusive, by start and then kind."""
    found = [(*m.span(), "assign") for m in re.finditer(ASSIGN, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= MIN_ASSIGN]
    found += [(*m.span(), "access") for m in re.finditer(ACCESS, text) if len(m[0]) >= MIN_ACCESS]
    found += [(*m.span(), "hex") for m in re.finditer(HEX, text) if len(m[0]) >= MIN_HEX]
    strings = re.finditer(rf"[A-Za-z0-9+/_.=-]{{{MIN_RANDOM},}}", text)
    found += [(*m.span(), "random") for m in strings if is_random(m[0], encode)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _candidates(texts: pa.Array) -> set[int]:
    """Indexes of the texts that hold a keyword or a long unbroken string."""
    data, offsets = flat_bytes(texts)
    starts, ends = runs(byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")[data], offsets)
    keywords = re.finditer(rb"password|passwd|secret|token|api_?key", data.tobytes().lower())
    at = np.concatenate([starts[ends - starts >= MIN_RANDOM], np.fromiter((m.start() for m in keywords), np.int64)])
    return set(owners(at, offsets).tolist())


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", ranks: str | None = None) -> DataFrame:
    """Per document its id and `spans`, an array of (start, end, kind).

    `ranks` is the path of the vocabulary's rank file, by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoding(path).encode_ordinary
        for part in text_slices(batches):
            texts = part.column("text")
            some = _candidates(texts)
            found = [secret_spans(texts[i].as_py(), encode) if i in some else [] for i in range(len(texts))]
            rows = [[{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, span)], ["id", "spans"])

    kind = docs.schema[id].dataType.simpleString()
    narrow = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return narrow.mapInArrow(scan, f"id {kind}, spans array<struct<start:int,end:int,kind:string>>").withColumnRenamed("id", id)


def mask_secrets(docs: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """`docs` with every secret in `text` replaced by its kind in angle brackets; overlapping secrets become one."""
    path = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    at = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoding(path).encode_ordinary
        for part in text_slices(batches, text):
            texts = part.column(at)
            some = _candidates(texts)
            if some:
                masked = [_masked(t.as_py(), encode) if i in some else t.as_py() for i, t in enumerate(texts)]
                part = part.set_column(at, part.schema.field(at), pa.array(masked, texts.type))
            yield part

    return docs.mapInArrow(mask, docs.schema)


def _masked(text: str, encode) -> str:
    out, done = [], 0
    for start, end, kind in secret_spans(text, encode):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
