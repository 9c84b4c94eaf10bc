"""Find personal data by patterns, and by a skip-chain random field that learns from them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.frames import read_table, whole_texts
from brook.llm.words import in_blocks

#: Kinds that a pattern proves by itself, and secrets, which are known by the name before them.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
SECRET = len(KINDS)
#: Label 0 is no personal data.
LABELS = len(KINDS) + 1
#: Rounds of message passing, and the probabilities that one token and that all tokens of a new span need.
ROUNDS = 12
SURE = 0.9
LIKELY = 0.5
#: Most weight of one link between two tokens, as a log ratio, and the least that equal spelling gives to equal labels.
STRONGEST_LINK = 2.5
LEAST_AGREEMENT = 2.0
#: Last digits that make two numbers the same one, and the weight of that: so many agree by chance once in 10 million.
ENDING = 7
SAME_NUMBER = ENDING * float(np.log(10))
#: Log odds against a token being a secret by itself: checksums and serial numbers look the same.
NO_SECRET = 5.0
#: Different feature sets that the model learns from; the most frequent ones, if there are more.
FEATURE_SETS = 50_000

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET_NAME = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|passphrase|credentials?|(?:api|access|private|secret)[ _-]?key)[\"']?\s{0,4}(?:=>?|:)\s{0,4}")
SECRET_VALUE = re.compile(r"[\"']?([^\s\"',;]{8,})")
MARK = re.compile(r"[0-9@]")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
OUTSIDE = ".,;:!?\"'"


def luhn(digits: str) -> bool:
    """Whether a row of digits ends in its right check digit."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_address(text: str) -> bool:
    """Whether each of the dotted parts is at most 255."""
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


Span = tuple[int, int, int]  # number of the kind in KINDS, start, end


def pattern_spans(text: str) -> list[Span]:
    """Personal data that a pattern proves, by kind and then by place, in linear time."""
    found: list[Span] = []
    if not MARK.search(text):
        return found
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and LOCAL_END.match(text, start - 1):
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((0, start, end))
    found += [(1, m.start(), m.end()) for m in ADDRESS.finditer(text) if is_address(m[0])]
    for m in DIGITS.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def secret_spans(text: str) -> list[Span]:
    """Values with a digit, of 8 characters or more, that are assigned to a name such as ``token`` or ``password``."""
    found: list[Span] = []
    at = 0
    while name := SECRET_NAME.search(text, at):
        at = name.end()
        value = SECRET_VALUE.match(text, at)
        if value and any("0" <= c <= "9" for c in value[1]):
            at = value.end()
            found.append((SECRET - 1, value.start(1), value.start(1) + len(value[1].rstrip(OUTSIDE))))
    return found


class Token(NamedTuple):
    """A token with a digit or ``@``: its place among all tokens of the text, its span, label and features."""

    place: int
    start: int
    end: int
    label: int
    features: int
    word: str


def _own_features(word: str) -> int:
    """What one token looks like, as bits."""
    digits = "".join(c for c in word if "0" <= c <= "9")
    sizes = (1, 2, 3, 4, 7, 11, 16, 20)
    bits = [
        "@" in word, word.startswith("+"), "(" in word or ")" in word, "-" in word, "=" in word, any(c.isalpha() for c in word),
        word.count(".") == 3, word.count(".") not in (0, 3), *[a <= len(digits) < b for a, b in zip(sizes, (*sizes[1:], 1 << 60), strict=True)],
        16 <= len(digits) <= 19 and luhn(digits), word.count(".") == 3 and bool(ADDRESS.fullmatch(word)) and is_address(word),
    ]
    return sum(1 << i for i, b in enumerate(bits) if b)


OWN_BITS = 18
#: Of the tokens beside it: starts with plus, has brackets, has a hyphen, and its number of digits.
BESIDE = [1, 2, 3, 8, 9, 10, 11, 12]
FEATURES = OWN_BITS + 2 * len(BESIDE) + 1


def marked_tokens(text: str, spans: list[Span]) -> list[Token]:
    """All tokens that could be part of personal data; others have no digit and no ``@``."""
    if not MARK.search(text):
        return []
    marked = []
    for place, m in enumerate(TOKEN.finditer(text)):
        if MARK.search(m[0]):
            word = m[0].strip(OUTSIDE)
            start = m.start() + m[0].find(word)
            marked.append((place, start, start + len(word), word, _own_features(word)))
    tokens = []
    # Spans of one kind don't overlap, so each kind's are walked in order beside the tokens.
    ahead = [sorted((b, a) for k, a, b in spans if k == kind)[::-1] for kind in range(len(KINDS))]
    for i, (place, start, end, word, own) in enumerate(marked):
        label = 0
        for kind, left in enumerate(ahead):
            while left and left[-1][0] <= start:
                left.pop()
            if left and left[-1][1] < end:
                label = kind + 1
                break
        features = own
        for side, j in enumerate((i - 1, i + 1)):
            if 0 <= j < len(marked) and abs(marked[j][0] - place) == 1:
                features |= sum(1 << (OWN_BITS + side * len(BESIDE) + n) for n, b in enumerate(BESIDE) if marked[j][4] >> b & 1)
        tokens.append(Token(place, start, end, label, features, word))
    return tokens


def _same_numbers(tokens: list[Token]) -> list[tuple[int, int]]:
    """Tokens of numbers that end like a proven phone or card number, however grouped, each with a token of that one.

    A number may lack the country code, or have zeros in its place.
    """
    written = {KINDS.index("card") + 1, KINDS.index("phone") + 1}
    if not any(t.label in written for t in tokens):
        return []
    parts = ["" if any(c.isalpha() or c == "@" for c in t.word) else "".join(c for c in t.word if "0" <= c <= "9") for t in tokens]

    def growing(i: int) -> Iterator[tuple[int, str]]:
        """The digits of a token, then with those of more and more tokens right before it."""
        first, number = i, parts[i]
        yield first, number
        while first and len(number) < 20 and parts[first - 1] and tokens[first].place - tokens[first - 1].place == 1 and tokens[first - 1].label == tokens[i].label:
            first -= 1
            number = parts[first] + number
            yield first, number

    proven: dict[str, tuple[int, str]] = {}
    for i, token in enumerate(tokens):
        if token.label in written and parts[i]:
            *_, (_, number) = growing(i)
            if len(number) >= ENDING:
                proven[number[-ENDING:]] = i, number
    found: dict[int, int] = {}
    for i, token in enumerate(tokens):
        if not token.label and parts[i]:
            for first, number in growing(i):
                number = number.lstrip("0")
                if len(number) >= ENDING:
                    at, whole = proven.get(number[-ENDING:], (0, ""))
                    if not whole.endswith(number):
                        break
                    found |= dict.fromkeys(range(first, i + 1), at)
    return [(at, i) for i, at in found.items()]


def _spelling(word: str) -> str:
    return "".join(c for c in word.lower() if c.isalnum())


#: What links two tokens: they are neighbours, are spelled alike, or belong to the same number or secret.
BESIDE_IT, ALIKE, SAME = range(3)


def _links(tokens: list[Token]) -> list[tuple[int, int, int]]:
    """Neighbours in the text, distant tokens of equal letters and digits, each with its last such one, and same numbers."""
    links, last = [(a, b, SAME) for a, b in _same_numbers(tokens)], {}
    secrets = {_spelling(t.word) for t in tokens if t.label == SECRET}
    for i, token in enumerate(tokens):
        if i and token.place - tokens[i - 1].place == 1:
            links.append((i - 1, i, BESIDE_IT))
        spelling = _spelling(token.word)
        if len(spelling) > 2:
            if spelling in last and token.place - tokens[last[spelling]].place > 1:
                links.append((last[spelling], i, SAME if spelling in secrets else ALIKE))
            last[spelling] = i
    return links


def _matrix(features: np.ndarray) -> np.ndarray:
    bits = (features[:, None] >> np.arange(FEATURES - 1)) & 1
    return np.hstack([bits, np.ones((len(bits), 1))]).astype("f8")


class Field(NamedTuple):
    """Weights of the features, of neighbouring labels, and of equal labels over a distance."""

    weights: np.ndarray
    beside: np.ndarray
    distant: np.ndarray


def _log_ratio(pairs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How much more often two labels meet than tokens with these labels would by chance, as a bounded logarithm.

    Never below 0: patterns cannot prove two numbers in a row, so that such
    pairs are rare among what they prove says nothing.
    """
    pairs, labels = pairs + pairs.T + 0.5, labels + 0.5
    chance = np.outer(labels, labels) / labels.sum() ** 2
    return np.clip(np.log(pairs / pairs.sum() / chance), 0, STRONGEST_LINK)


def train_field(documents: DataFrame) -> Field:
    """Learn from what the patterns prove in all documents, without any labelled data.

    Tokens are counted in Spark by features and label, and links by their two
    labels, so the driver gets a bounded table. The weights of features, of
    neighbours and of distant links are then fitted piece by piece.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[tuple[str, int, int], int] = {}
            for text in batch.column(0):
                tokens = marked_tokens(text.as_py(), pattern_spans(text.as_py()) + secret_spans(text.as_py()))
                seen = [("token", t.features, t.label) for t in tokens]
                seen += [("distant" if kind == ALIKE else "beside", tokens[a].label, tokens[b].label) for a, b, kind in _links(tokens) if kind != SAME]
                for row in seen:
                    rows[row] = rows.get(row, 0) + 1
            what, a, b = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(what, pa.string()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(list(rows.values()), pa.int64())],
                ["what", "a", "b", "n"],
            )

    counts = whole_texts(documents).where(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(counted, "what string, a long, b long, n long")
    # Links have few different labels and come first, so that rare ones stay.
    rows = counts.groupBy("what", "a", "b").agg(F.sum("n").alias("n")).orderBy(F.col("what") == "token", F.desc("n"), "what", "a", "b").limit(FEATURE_SETS).collect()
    links = {kind: np.zeros((LABELS, LABELS)) for kind in ("beside", "distant")}
    for r in rows:
        if r["what"] != "token":
            links[r["what"]][r["a"], r["b"]] += r["n"]
    tokens = [r for r in rows if r["what"] == "token"]
    labels = np.bincount([r["b"] for r in tokens], [r["n"] for r in tokens], LABELS)
    weights = np.zeros((FEATURES, LABELS))
    if tokens:
        x, y = _matrix(np.array([r["a"] for r in tokens])), np.eye(LABELS)[[r["b"] for r in tokens]]
        # The root keeps frequent feature sets from drowning out the rare ones.
        n = np.sqrt([r["n"] for r in tokens])[:, None]
        speed = np.zeros_like(weights)
        for _ in range(800):
            score = x @ weights
            share = np.exp(score - score.max(axis=1, keepdims=True))
            slope = x.T @ (n * (share / share.sum(axis=1, keepdims=True) - y)) / n.sum() + 1e-4 * weights
            speed = 0.9 * speed - slope
            weights = weights + speed
    agree = np.maximum(np.diag(_log_ratio(links["distant"], labels)), LEAST_AGREEMENT)
    return Field(weights, _log_ratio(links["beside"], labels), np.diag(agree))


def label_probabilities(field: Field, tokens: list[Token], links: list[tuple[int, int, int]]) -> np.ndarray:
    """Probability of each label for each token, by loopy belief propagation.

    Tokens whose label a pattern proves are fixed. They pass it on to their
    neighbours, to equal tokens far away and to the same number written otherwise.
    """
    own = _matrix(np.array([t.features for t in tokens], "i8")) @ field.weights
    known = np.array([t.label for t in tokens])
    own[:, SECRET] = own[:, 0] - NO_SECRET
    own[known > 0] = -50.0
    own[known > 0, known[known > 0]] = 0.0
    own -= own.max(axis=1, keepdims=True)
    belief = own
    if links:
        a, b, kind = (np.array(c) for c in zip(*links, strict=True))
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        back = np.roll(np.arange(len(source)), len(a))
        weight = np.stack([field.beside, field.distant, SAME_NUMBER * np.eye(LABELS)])[np.concatenate([kind, kind])]
        sent = np.zeros((len(source), LABELS))
        for _ in range(ROUNDS):
            ready = (belief[source] - sent[back])[:, :, None] + weight
            top = ready.max(axis=1)
            fresh = top + np.log(np.exp(ready - top[:, None, :]).sum(axis=1))
            sent = 0.5 * sent + 0.5 * (fresh - fresh.max(axis=1, keepdims=True))  # damped, since links form loops
            belief = own.copy()
            np.add.at(belief, target, sent)
    share = np.exp(belief - belief.max(axis=1, keepdims=True))
    return share / share.sum(axis=1, keepdims=True)


def find_spans(field: Field, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text, what patterns prove, and secrets with what the random field adds. All texts form one graph."""
    base = [pattern_spans(text) for text in texts]
    tokens: list[Token] = []
    links: list[tuple[int, int, int]] = []
    owner: list[int] = []
    added = [secret_spans(text) for text in texts]
    for i, (text, spans) in enumerate(zip(texts, base, strict=True)):
        own = marked_tokens(text, spans + added[i])
        links += [(a + len(tokens), b + len(tokens), kind) for a, b, kind in _links(own)]
        tokens += own
        owner += [i] * len(own)
    if tokens:
        chance = label_probabilities(field, tokens, links)
        best, most = chance.argmax(axis=1), chance.max(axis=1)
        runs: list[list[int]] = []  # neighbouring tokens of one kind; a token that is complete by itself stands alone
        open_run = False
        for i in np.flatnonzero((best > 0) & (most >= LIKELY)).tolist():
            token = tokens[i]
            if token.label:
                open_run = False
                continue
            whole = bool(pattern_spans(token.word))
            last = runs[-1][-1] if runs else i
            if open_run and not whole and owner[last] == owner[i] and best[last] == best[i] and tokens[last].place == token.place - 1:
                runs[-1].append(i)
            else:
                runs.append([i])
            open_run = not whole
        for run in runs:
            if most[run].max() >= SURE:
                added[owner[run[0]]].append((int(best[run[0]]) - 1, tokens[run[0]].start, tokens[run[-1]].end))
    return list(zip(base, added, strict=True))


def find_personal_data(
    documents: DataFrame, field: Field | None = None, replace: bool = False, carry: bool = False
) -> DataFrame:
    """Personal data in every whole text.

    Patterns prove e-mail and IP addresses, card numbers (by their check digit)
    and phone numbers. A skip-chain conditional random field adds what they
    miss: parts of a phone number written without its country code, say, once
    the whole number stands elsewhere in the text. Its links join neighbouring
    tokens, distant tokens of equal spelling, and numbers with the same last
    digits as a proven one, however they are grouped. Values assigned to names
    such as ``token`` or ``password`` are secrets, wherever they stand in the
    text again. Loopy message passing makes their labels consistent within a document. ``field`` is
    learned from the documents themselves by default.

    Columns: ``doc_id, base`` and ``added`` (arrays of ``kind, start, end`` in
    code points, end exclusive) and, if ``replace``, ``clean_text`` with each
    span replaced by its kind in brackets; with ``carry``, the other columns
    inside ``record``.

    A null or empty text has no personal data. Repeated rows and a null
    ``doc_id`` are kept, other columns are ignored, and an empty table gives no
    rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field or train_field(documents))
    spans = "array<struct<kind:string,start:int,end:int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            texts = batch.column("text").to_pylist()
            each = find_spans(shared.value, texts)
            named = [[[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in part] for part in column] for column in zip(*each, strict=True)]
            columns = [batch.column("doc_id"), *(pa.array(c, kind) for c in named)]
            if replace:
                columns.append(pa.array([mask(t, [*base, *more]) for t, (base, more) in zip(texts, each, strict=True)], pa.string()))
            if carry:
                columns.append(batch.column("record"))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "base", "added", *["clean_text"] * replace, *["record"] * carry]
    texts = whole_texts(documents, carry)
    schema = f"doc_id long, base {spans}, added {spans}" + ", clean_text string" * replace + f", record {texts.dtypes[-1][1]}" * carry
    return texts.mapInArrow(found, schema)


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; of overlapping ones, the first and longest names them all."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    order = F.array(*[F.lit(k) for k in KINDS])
    every = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))))
    return found.select(
        "doc_id",
        *[_count("base", k).alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(every).alias("spans"),
        _count("added", "secret").alias("n_secret"),
    )
