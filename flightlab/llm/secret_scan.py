"""Find credentials in texts: fixed patterns, and a character network that weighs every finding.

Three patterns find assignments, access-key ids and long hexadecimal runs. Their near misses are
candidates too: assignments of short values and other long runs of key-like characters. A small
convolutional network reads every finding and candidate with its surroundings. It gives each the
probability of a real credential and decides which candidates to add. It is trained in numpy on
findings that are labelled by how they were made: random keys in common public formats
against addresses, paths, checksums, words and other harmless strings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightlab.llm.common import map_slices, read_table

# Kinds in the order in which findings with one start are listed.
KINDS = ("assign", "access", "hex", "learned")

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20,}")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

SHORTEST, SHORT = 8, 12  # an assigned value of 8 to 11 characters is a near miss

CONTEXT = 16  # characters read on either side of a candidate
WINDOW, STRIDE = 64, 40
WIDTH, FILTERS = 5, 16


def base_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the pattern findings; of an assignment, the value has 12+ characters."""
    found = []
    low = text.lower()
    if any(k in low for k in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def apart(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans that overlap none of `taken`. Both are sorted; spans don't overlap each other."""
    out, at, reach = [], 0, 0
    for start, end in spans:
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            out.append((start, end))
    return out


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Near misses that overlap no known finding: short assigned values, and long key-like runs with a letter."""
    taken = [(start, end) for start, _, end in known]
    low = text.lower()
    short = apart([m.span() for m in ASSIGN.finditer(text) if SHORTEST <= len(m[2]) < SHORT], taken) \
        if any(k in low for k in _KEYWORDS) else []
    runs = [m.span() for m in CANDIDATE.finditer(text) if re.search("[A-Za-z]", m[0])]
    return sorted(short + apart(runs, sorted(taken + short)))


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Character codes of a candidate and its surroundings, in overlapping windows.

    Codes from 128 on are characters of the candidate; 127 is any character beyond ASCII, 0 none.
    """
    left = max(0, start - CONTEXT)
    codes = np.array([min(ord(c), 127) for c in text[left:end + CONTEXT]], np.int16)
    codes[start - left:end - left] += 128
    count = max(1, -(-(len(codes) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int16)
    padded[:len(codes)] = codes
    return padded[np.arange(count)[:, None] * STRIDE + np.arange(WINDOW)]


class CharacterNetwork:
    """One convolution over characters, largest and mean response, logistic output."""

    def __init__(self, seed: int = 3):
        r = np.random.default_rng(seed)
        self.p = {"conv": r.normal(0, 0.3, (WIDTH, 256, FILTERS)), "b": np.zeros(FILTERS),
                  "out": r.normal(0, 0.3, 2 * FILTERS), "bias": np.zeros(1)}
        self.threshold = 0.0
        self.slope, self.shift = 1.0, 0.0  # from responses to probabilities

    def forward(self, codes: np.ndarray):
        steps = WINDOW - WIDTH + 1
        response = self.p["b"] + sum(self.p["conv"][k][codes[:, k:k + steps]] for k in range(WIDTH))
        active = np.maximum(response, 0)
        pooled = np.concatenate([active.max(axis=1), active.mean(axis=1)], axis=1)
        return pooled @ self.p["out"] + self.p["bias"], active, pooled

    def gradients(self, codes: np.ndarray, y: np.ndarray) -> dict:
        logits, active, pooled = self.forward(codes)
        error = (1 / (1 + np.exp(-logits)) - y) / len(y)
        d_pooled = error[:, None] * self.p["out"]
        steps = active.shape[1]
        d = np.repeat(d_pooled[:, None, FILTERS:] / steps, steps, axis=1)
        np.put_along_axis(d, top := active.argmax(axis=1)[:, None],
                          np.take_along_axis(d, top, 1) + d_pooled[:, None, :FILTERS], 1)
        d *= active > 0
        conv = np.zeros_like(self.p["conv"])
        for k in range(WIDTH):
            np.add.at(conv[k], codes[:, k:k + steps], d)
        return {"conv": conv, "b": d.sum(axis=(0, 1)), "out": error @ pooled, "bias": error.sum(keepdims=True)}

    def responses(self, found: Iterable[np.ndarray]) -> np.ndarray:
        """The strongest response of each finding, given as its windows."""
        out = [np.zeros(0)]
        for portion in batched(found, 256):
            rows = np.concatenate(portion)
            logits = np.concatenate([self.forward(rows[i:i + 1024])[0] for i in range(0, len(rows), 1024)])
            out.append(np.maximum.reduceat(logits, np.cumsum([0] + [len(f) for f in portion[:-1]])))
        return np.concatenate(out)

    def accepts(self, found: Iterable[np.ndarray]) -> np.ndarray:
        """Whether each candidate, given as its windows, is a credential."""
        return self.responses(found) >= self.threshold

    def calibrate(self, responses: np.ndarray, y: np.ndarray, steps: int = 30) -> None:
        """Fit the logistic curve from responses to the share of credentials, by Newton's method."""
        x, w = np.stack([responses, np.ones(len(y))]), np.zeros(2)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-(w @ x)))
            w -= np.linalg.solve((x * p * (1 - p)) @ x.T + 1e-3 * np.eye(2), x @ (p - y) + 1e-3 * w)
        self.slope, self.shift = map(float, w)

    def probabilities(self, responses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * responses + self.shift, -30, 30)))


# Parts the surroundings of a made-up finding from the finding.
BEFORE = "\0"


def made_up_findings(count: int, seed: int = 11) -> list[tuple[str, int, int, int]]:
    """(text, start, end, label) with random keys (1) and harmless long strings (0)."""
    r = np.random.default_rng(seed)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def draw(alphabet: str, low: int, high: int = 0) -> str:
        return "".join(r.choice(list(alphabet), r.integers(low, max(low, high) + 1)))

    def word() -> str:
        return "".join(r.choice(["th", "er", "in", "on", "re", "de", "la", "ti", "es", "or", "an", "ou", "st", "ch", "em", "io"],
                                r.integers(1, 5)))

    def assigned(value: str) -> str:
        return str(r.choice(["password", "passwd", "secret", "token", "api_key", "apikey", "TOKEN", "Password"])
                   + r.choice([": ", "=", " = ", ':"', '="'])) + value

    any_case = lower + upper + digits
    hexadecimal = "0123456789abcdef"
    keys = [
        lambda: r.choice(["ghp_", "gho_", "glpat-", "sk_live_", "sk-", "pk_live_", "xoxb-", "npm_"]) + draw(any_case, 24, 48),
        lambda: "eyJ" + draw(any_case, 20, 60) + ".eyJ" + draw(any_case, 20, 80) + "." + draw(any_case + "_-", 30, 43),
        lambda: "AIza" + draw(any_case + "_-", 35),
        lambda: draw(any_case + "+/", 32, 88) + r.choice(["", "=", "=="]),
        lambda: draw(upper + digits, 20, 40),
        lambda: draw(any_case, 24, 64),
        lambda: draw(lower + upper, 24, 48),
        lambda: assigned(draw(any_case, 8, 40)),
        lambda: "AKIA" + draw(upper + digits, 16),
        lambda: r.choice(["key ", "secret key ", "private "]) + BEFORE + draw(hexadecimal, 32, 64),
    ]
    harmless = [
        lambda: ".".join(word() for _ in range(r.integers(2, 5))) + draw(digits, 1, 3) + ".example." + r.choice(["com", "org", "net"]),
        lambda: "/".join(word() for _ in range(r.integers(3, 7))) + "/" + draw(digits, 1, 6) + r.choice([".html", "", ".jpg", "/"]),
        lambda: "-".join(word() for _ in range(r.integers(4, 9))) + "-" + draw(digits, 1, 4),
        lambda: "_".join(word() for _ in range(r.integers(4, 9))) + draw(digits, 1, 4),
        lambda: "-".join([draw(digits, 4), draw(digits, 2), draw(digits, 2)]) + "T" + draw(digits, 2) + "." + draw(digits, 6, 9),
        lambda: r.choice(["=", "-", "_", "."]) * int(r.integers(20, 60)) + r.choice(["a1", "p2", "x9"]),
        lambda: "".join(word() for _ in range(r.integers(5, 9))) + draw(digits, 1, 4),
        lambda: "".join(word().capitalize() for _ in range(r.integers(5, 9))) + draw(digits, 1, 2),
        lambda: word() + "".join(r.choice(["+", "=", "."]) + draw(digits, 2, 5) for _ in range(r.integers(5, 9))),
        lambda: "-".join(draw(hexadecimal, n) for n in (8, 4, 4, 4, 12)),
        lambda: "".join(word() for _ in range(r.integers(6, 10))),
        lambda: assigned(word() + word() + word()),
        lambda: r.choice(["commit ", "sha256 ", "checksum ", "md5 "]) + BEFORE + draw(hexadecimal, 32, 64),
    ]
    out = []
    for i in range(count):
        label = int(i % 2)
        make = keys if label else harmless
        lead, _, body = str(make[r.integers(len(make))]()).rpartition(BEFORE)
        before = " ".join(word() for _ in range(r.integers(0, 5))) + r.choice([" ", ": ", "=", ' "', "\n", "@" if not label else " "]) + lead
        out.append((before + body + r.choice([" ", ". ", '" ', "\n", ""]) + " ".join(word() for _ in range(r.integers(0, 5))),
                    len(before), len(before) + len(body), label))
    return out


def train(findings: list[tuple[str, int, int, int]], recall: float = 0.98, epochs: int = 8,
          seed: int = 3) -> CharacterNetwork:
    """Fit on four fifths of labelled findings; the others set the threshold and the probabilities.

    The threshold is the highest threshold that still finds the share `recall` of the held-out credentials.
    """
    r = np.random.default_rng(seed)
    net = CharacterNetwork(seed)
    fifth = len(findings) // 5
    codes = [encode(t, s, e) for t, s, e, _ in findings]
    y = np.array([label for *_, label in findings], np.float64)
    rows = np.concatenate(codes[fifth:])
    labels = np.repeat(y[fifth:], [len(c) for c in codes[fifth:]])
    m = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.p.items()}
    step = 0
    for _ in range(epochs):
        order = r.permutation(len(rows))
        for at in range(0, len(rows), 128):
            pick = order[at:at + 128]
            step += 1
            for k, g in net.gradients(rows[pick], labels[pick]).items():
                m[k][0] += 0.1 * (g - m[k][0])
                m[k][1] += 0.001 * (g * g - m[k][1])
                net.p[k] -= 0.01 * (m[k][0] / (1 - 0.9 ** step)) / (np.sqrt(m[k][1] / (1 - 0.999 ** step)) + 1e-8)
    held_out = net.responses(codes[:fifth])
    net.calibrate(held_out, y[:fifth])
    logits = np.sort(held_out[y[:fifth] == 1])
    net.threshold = float(logits[int((1 - recall) * len(logits))])
    return net


@lru_cache(maxsize=1)
def default_network() -> CharacterNetwork:
    return train(made_up_findings(6_000))


def scan(texts: list[str], network: CharacterNetwork) -> list[list[tuple[int, int, int, float]]]:
    """(start, kind, end, probability) of all findings of each text, in order."""
    base = [base_findings(t) for t in texts]
    weighed = [(i, f) for i, t in enumerate(texts) for f in base[i] + [(s, 3, e) for s, e in candidates(t, base[i])]]
    responses = network.responses(encode(texts[i], s, e) for i, (s, _, e) in weighed)
    found: list[list] = [[] for _ in texts]
    for (i, finding), response, p in zip(weighed, responses, network.probabilities(responses)):
        if finding[1] < 3 or response >= network.threshold:
            found[i].append((*finding, float(p)))
    return [sorted(f) for f in found]


def listed(found: list[tuple]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e, *_ in found)


def redact(text: str, found: list[tuple], mark: str = "[secret]") -> str:
    """The text with each finding, or run of overlapping ones, replaced by a mark."""
    out, at = [], 0
    for start, _, end, *_ in found:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def find_secrets(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """Findings of every document: counts per pattern, a digest of the pattern findings, all spans.

    `probabilities` holds each span's probability of being a real credential, in the same order.

    Offsets count code points; ends are exclusive. Null and empty texts have no findings; repeated
    rows repeat theirs; other columns than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network or default_network())

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            found = scan(_texts(batch.column(1)), shared.value)
            base = [[f for f in each if f[1] < 3] for each in found]
            counts = {f"n_{KINDS[k]}": [sum(f[1] == k for f in each) for each in base] for k in range(3)}
            return {"doc_id": batch.column(0), **counts,
                    "base_sha256": [hashlib.sha256(listed(b).encode()).hexdigest() for b in base],
                    "spans": [listed(f) for f in found],
                    "probabilities": [",".join(f"{p:.3f}" for *_, p in f) for f in found]}
        return work

    return map_slices(docs.select("doc_id", "text"),
                      "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                      "probabilities string", start)


def redact_secrets(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """The same rows and columns with every finding in `text` replaced by a mark.

    Texts without findings, null ones among them, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network or default_network())
    names = docs.columns
    place = names.index("text")

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            texts = batch.column(place).to_pylist()
            found = scan([t or "" for t in texts], shared.value)
            clean = [redact(t, f) if f else t for t, f in zip(texts, found)]
            return dict(zip(names, batch.columns)) | {"text": clean}
        return work

    return map_slices(docs, docs.schema, start)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole text of every document."""
    return find_secrets(read_table(spark, folder, "documents"))
