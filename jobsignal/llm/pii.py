"""Personal data in texts: fixed patterns, and a conditional random field for other forms.

The field labels words by their shapes and neighbours. It is trained from a small
labelled table and decoded by Viterbi for all sequences of a batch at once. It only adds
spans: what the patterns find always stays.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.crf import Chain, Lanes, fit, viterbi

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Possessive, and only from the start of a run of digits: the same matches in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
SIGN = re.compile(r"[0-9@]|[\[(] ?(?:at|dot) ?[\])]")
WORD = re.compile(r"\S+")
FEATURES = 1 << 15
#: Words on either side of one with a digit or sign that are labelled with it.
AROUND = 5
#: Words that are labelled at a time.
PORTION = 20_000

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ signs, so that long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, (end := m.end()), "email"
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of everything that the fixed patterns find."""
    out = list(emails(text))
    out += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or "0") < 256 for x in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def plain_shape(word: str) -> str:
    """Digits as 0, capitals as X, other letters as x; a long run of letters counts as three."""
    word = re.sub(r"[^\W\d_]", lambda m: "X" if m[0].isupper() else "x", re.sub(r"[0-9]", "0", word))
    return re.sub(r"([xX])\1{2,}", r"\1\1\1", word)


known_shape = lru_cache(maxsize=100_000)(plain_shape)


def shape(word: str) -> str:
    return known_shape(word) if len(word) < 100 else plain_shape(word)


def word_features(words: list[str], i: int) -> list[int]:
    word, n = words[i], len(words)
    own = shape(word)
    digits = sum(c == "0" for c in own)
    before, after = (shape(words[k]) if 0 <= k < n else "" for k in (i - 1, i + 1))
    far = [shape(words[k]) if 0 <= k < n else "" for k in (i - 2, i + 2)]
    core = own.strip(".,;!?")
    found = [
        f"s{core}", f"d{digits}", f"p{before}|{core}", f"n{core}|{after}", f"b{before}", f"a{after}", f"f{far[0]}|{before}|{core}", f"g{core}|{after}|{far[1]}",
        f"c{'@' in word}{':' in word}{'.' in core}{'/' in word}{digits > 0}", f"e{own[-1:]}", f"w{word.lower()}" if len(word) < 7 and not digits else "w",
    ]
    return [zlib.crc32(x.encode()) % FEATURES for x in found]


def sequences(text: str) -> Iterator[tuple[list[re.Match], int, int]]:
    """The words around each digit or @ or its spelling; no personal data lies elsewhere.
    Of each list, the words from the first number up to the second are to be labelled; the others
    are their neighbours. Only these words are kept, however long the text is."""
    recent: deque[re.Match] = deque(maxlen=AROUND + 2)
    held: list[re.Match] = []
    first = last = 0
    low = 0
    for i, word in enumerate(WORD.finditer(text)):
        if SIGN.search(word[0]):
            if held and i - AROUND <= last + AROUND + 1:
                missing = i - first - len(held)
                held += list(recent)[len(recent) - missing :]
            else:
                if held:
                    yield held, low, min(len(held), last - first + AROUND + 1)
                held = list(recent)
                first, low = i - len(held), max(0, len(held) - AROUND)
            held.append(word)
            last = i
        elif held and i <= last + AROUND + 2:
            held.append(word)
        recent.append(word)
    if held:
        yield held, low, min(len(held), last - first + AROUND + 1)


def train_span_model(examples: DataFrame, most_rows: int = 5000, epochs: int = 8) -> Chain:
    """Fit on ``examples`` (text, spans: kind:start:end, comma-joined), a small table of
    which at most ``most_rows`` rows are used. Labels: 0 for other words, then the first
    and the following words of each kind."""
    feats, label, start, size = [], [], [], []
    for text, spans in examples.orderBy(F.xxhash64("text")).limit(most_rows).toPandas()[["text", "spans"]].itertuples(index=False):
        for words, first, last in sequences(text or ""):
            marked = [0] * len(words)
            for kind, low, high in (x.split(":") for x in (spans or "").split(",") if x):
                inside = [i for i, w in enumerate(words) if w.start() < int(high) and w.end() > int(low)]
                for k, i in enumerate(inside):
                    marked[i] = 1 + 2 * KINDS.index(kind) + (k > 0)
            plain = [w[0] for w in words]
            start.append(len(label))
            size.append(last - first)
            feats += [word_features(plain, i) for i in range(first, last)]
            label += marked[first:last]
    if not label:
        return Chain(np.zeros((FEATURES, 9), np.float32), np.zeros((9, 9)))
    width = len(feats[0])
    model = fit(np.array(feats).ravel(), np.arange(len(feats) + 1) * width, np.array(label), np.array(start), np.array(size), FEATURES, 9, epochs, batch=64)
    return Chain(model.weights.astype(np.float32), model.follow)


def plausible(kind: str, value: str) -> bool:
    digits = len(NOT_DIGIT.sub("", value))
    if kind == "phone":
        return 9 <= digits <= 15 and not re.search(r"[^\W\d_]", value)
    if kind == "card":
        return 14 <= digits <= 19 and luhn(NOT_DIGIT.sub("", value))
    if kind == "ip":
        return value.count(":") >= 3 and re.fullmatch(r"[0-9a-fA-F:.]+", value) is not None
    return re.search(r"\S.*(@|[\[(] ?at ?[\])]).*\S", value) is not None and re.search(r"\.|dot", value) is not None


def model_spans(texts: list[str], model: Chain) -> list[list[Span]]:
    """What the model finds in each text; a value that can't be of its kind is left out.
    Words are labelled in portions, so that a long text doesn't fill the memory."""
    out: list[list[Span]] = [[] for _ in texts]
    portion, size = [], 0
    for n, text in enumerate(texts):
        for words, low, high in sequences(text):
            portion.append((n, words, low, high))
            size += high - low
            if size >= PORTION:
                label(texts, portion, model, out)
                portion, size = [], 0
    if portion:
        label(texts, portion, model, out)
    return out


def label(texts: list[str], portion: list[tuple[int, list[re.Match], int, int]], model: Chain, out: list[list[Span]]) -> None:
    """Add to ``out`` what the model finds in some sequences of words."""
    size = np.array([high - low for _, _, low, high in portion])
    start = np.cumsum(size) - size
    scores = []
    for _, words, low, high in portion:
        plain = [w[0] for w in words]
        for i in range(low, high, PORTION):
            feats = np.array([word_features(plain, k) for k in range(i, min(high, i + PORTION))])
            scores.append(model.weights[feats].sum(1))
    labels = viterbi(np.concatenate(scores), model.follow, Lanes.of(start, size))
    for (n, words, low, high), first in zip(portion, start.tolist(), strict=True):
        words, i = words[low:high], 0
        while i < len(words):
            if own := int(labels[first + i]):
                kind, j = (own - 1) // 2, i + 1
                while j < len(words) and labels[first + j] == 2 * kind + 2:
                    j += 1
                value = texts[n][words[i].start() : words[j - 1].end()]
                at = words[i].start() + len(value) - len(value.lstrip("\"'<"))
                value = value.lstrip("\"'<").rstrip(".,;:!?\"'>")
                if plausible(KINDS[kind], value):
                    out[n].append((at, at + len(value), KINDS[kind]))
                i = j
            else:
                i += 1


def all_spans(texts: pa.Array, model: Chain) -> tuple[list[str], list[str]]:
    """Of each text: spans of the patterns, and these with what the model adds."""
    base, every = [""] * len(texts), [""] * len(texts)
    held = [(i, t) for i, t in enumerate(texts.to_pylist()) if t and SIGN.search(t)]
    for (i, text), more in zip(held, model_spans([t for _, t in held], model), strict=True):
        own = pattern_spans(text)
        more = [s for s in more if all(s[1] <= o[0] or o[1] <= s[0] for o in own)]
        base[i] = joined(own)
        every[i] = joined(sorted(own + more, key=lambda s: (s[0], KINDS.index(s[2])))) if more else base[i]
    return base, every


def find_personal_data(docs: DataFrame, model: Chain) -> DataFrame:
    """``docs`` with two more columns: base_spans (of the fixed patterns) and spans (with
    those that the model adds), as kind:start:end in code points, ordered by start and
    kind, comma-joined.

    A model span that touches a pattern's span is dropped. A null or empty text has no
    spans. Other columns stay; base_spans and spans replace columns of these names.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<base_spans string, spans string>")
    def spans(texts: pa.Array) -> pa.Array:
        parts = [all_spans(texts.slice(i, 256), sent.value) for i in range(0, len(texts), 256)]
        return pa.StructArray.from_arrays([pa.array([x for p in parts for x in p[k]], pa.string()) for k in range(2)], names=["base_spans", "spans"])

    kept = [c for c in docs.columns if c not in ("base_spans", "spans")]
    return docs.select(*kept, spans(F.col("text").cast("string")).alias("_found")).select(*kept, "_found.base_spans", "_found.spans")


def redacted(text: str, spans: str) -> str:
    """Put the kind in angle brackets in place of each span; overlapping spans become one."""
    out, end = [], 0
    for kind, low, high in (x.split(":") for x in spans.split(",") if x):
        if int(low) >= end:
            out += [text[end : int(low)], f"<{kind.upper()}>"]
        end = max(end, int(high))
    return "".join(out) + text[end:]


def redact(docs: DataFrame, model: Chain) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as <EMAIL>. A null
    text stays null; n_chars, where there is one, is counted anew."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(texts), 256):
            part = texts.slice(i, 256)
            out += [t and redacted(t, s) for t, s in zip(part.to_pylist(), all_spans(part, sent.value)[1], strict=True)]
        return pa.array(out, pa.string())

    cleaned = docs.withColumn("text", clean(F.col("text").cast("string")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned
