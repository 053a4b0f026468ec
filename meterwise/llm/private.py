"""Personal data in texts: fixed patterns, and a skip-chain model for what they miss.

E-mail addresses, IP addresses, card and phone numbers are found by their patterns. A
conditional random field then labels the words with digits or an @ sign, and any word
that repeats a part of such data, as private or not. Neighbours in the text share a
potential, and so do equal and similar words anywhere in it (skip links): a name found in
an address is private wherever the document repeats it, and so is a phone number written
another way. Loopy message passing settles the labels of a whole document.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRACE = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
# First parts of addresses that name a role, not a person.
_ROLES = "admin billing contact hello help info jobs mail office press sales service support team".split()
# Log-odds of words without a digit or @ sign: the model knows none, and only those that repeat part of an address matter.
_CAPITALISED, _LOWER = -1.0, -8.0
_SHARED = 7  # digits in a row that make two numbers similar
_EDGES = "\"'()[]{}<>.,;:!?=#*"

# Made-up words and whether they are private: the labelled table that the model is trained on.
# Numbers as long as a card's that aren't valid ones are order numbers and the like.
EXAMPLES = {
    True: (
        "j.doe_77@mail.test anna@post.test 555-0143-8821 0049-30-5550199 (030)5550-1234 5550199321 "
        "10.20.30.40 192.168.17.201 kim(at)post.test AKIA2EXAMPLE77KEY90 password=51f0aa97be34c1d2 "
        "9f86d081884c7d659a2feaa0c55ad015 token=ab12cd34ef56ab78 DE89370400440532013000 078-05-1120 219-09-9999 user83921@host (020)7946-0018"
    ).split(),
    False: (
        "3 2.0 4.0 12 1999 2024 10% 3rd v1.2 42nd 1,000 12,500 100 7:30 24/7 1990s #12 A4 H2O MP3 x86 50/50 1.5 "
        "0.25 2.0.1 @ @home 3D 2023-24 $45 16:9 No.5 1st 365 64-bit 12.5% 2/3 1984 007 18th 5G 80 90s 3.14 1914-1918 "
        "4111111111111112 8412000000573391 7000-1234-0000-5678 3000-0000-0000-1234 2019-2021"
    ).split(),
}

# Least chance of a word that is reported: above that of every other example when the model is trained without it.
SURE = 0.65


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, in one pass over the @ signs."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1


def patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and place; places count code points."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdecimal() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _features(word: str) -> list[float]:
    """What a word looks like, for the model's own potential of each word."""
    digits = sum("0" <= c <= "9" for c in word)
    letters = sum(c.isalpha() for c in word)
    return [1.0, min(digits, 12) / 4, digits >= 6, "@" in word[1:-1], digits >= 4 and letters >= 4, min(len(word), 24) / 8, digits < 5 and letters < 3, digits > 12 and not letters]


@lru_cache(maxsize=1)
def trained() -> np.ndarray:
    """Weights of the features, fitted to ``EXAMPLES``."""
    return fitted(EXAMPLES)


def fitted(examples: dict[bool, Sequence[str]]) -> np.ndarray:
    """Weights of the features by penalised logistic regression."""
    x = np.array([_features(w.strip(_EDGES)) for label in (True, False) for w in examples[label]], float)
    y = np.repeat([1.0, 0.0], [len(examples[True]), len(examples[False])])
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (y - p) - 0.05 * w)
    return w


def marginals(own: np.ndarray, links: list[tuple[int, int, float]], rounds: int = 20) -> np.ndarray:
    """Chance of each word being private, by loopy message passing.

    ``own`` holds the words' log-odds; a link (i, j, w) favours equal labels by w.
    """
    if not links:
        return 1 / (1 + np.exp(-own))
    a, b, w = (np.array(x) for x in zip(*links))
    source, target, w = np.concatenate((a, b)), np.concatenate((b, a)), np.concatenate((w, w))
    back = np.roll(np.arange(len(source)), len(a))
    message = np.zeros(len(source))
    for _ in range(rounds):
        belief = own + np.bincount(target, message, len(own))
        rest = belief[source] - message[back]
        new = np.logaddexp(rest + w, 0) - np.logaddexp(rest, w)
        message = (message + new) / 2
    return 1 / (1 + np.exp(-(own + np.bincount(target, message, len(own)))))


def _name_parts(address: str) -> set[str]:
    """The person's names in an address, whole and in parts; single letters are left out."""
    local = address.partition("@")[0].lower()
    return {n for n in (local, *re.split(r"[._%+0-9-]+", local)) if len(n) > 1 and n not in _ROLES}


def _number_links(nodes: list[tuple[int, int, str, str]], numbers: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """Links of words to found numbers that they repeat in another notation.

    ``numbers`` holds every run of ``_SHARED`` digits of the found numbers, with a word of each.
    Words next to each other are read as one number. A link weighs as much as the digits shared.
    """
    run: list[tuple[str, int]] = []  # digits and the word that each is from
    for i, (start, _, _, word) in enumerate([*nodes, (1 << 62, 0, "", "")]):
        if run and (start - nodes[run[-1][1]][1] > 3 or any(c.isalpha() for c in word)):
            digits = "".join(d for d, _ in run)
            hits = [numbers.get(digits[k : k + _SHARED]) for k in range(len(digits) - _SHARED + 1)]
            shared: dict[int, int] = {}
            for k, anchor in enumerate(hits):
                if anchor is not None:
                    shared.update((at, anchor) for at in range(k, k + _SHARED))
            total = Counter(shared.values())
            words = Counter(n for _, n in run)
            for (n, anchor), count in Counter((run[at][1], anchor) for at, anchor in shared.items()).items():
                if count == words[n] and n != anchor:
                    yield anchor, n, float(total[anchor])
            run = []
        if not any(c.isalpha() for c in word):
            run += [(c, i) for c in word if "0" <= c <= "9"]


def model_spans(text: str, found: list[tuple[str, int, int]], sure: float = SURE, near: float = 0.5, same: float = 4.0) -> list[tuple[str, int, int]]:
    """Private words beside the ``found`` patterns, as spans of the kind "private".

    ``near`` and ``same`` are the weights of links between neighbours and between words that are
    equal or parts of one name. Each word has at most two such links, to an address and to the
    word's last repeat, so links grow with the words. A word that the text also writes in
    lower case is thus taken for a common one, even where it is part of an address.
    """
    covered = sorted((a, b) for _, a, b in found)
    names = {part: b for kind, a, b in found if kind == "email" for part in _name_parts(text[a:b])}
    nodes = []
    for m in _WORD.finditer(text):
        word = m[0].strip(_EDGES)
        name = word.partition("@")[0].lower()
        if word and (name in names or _TRACE.search(word)):
            start = m.start() + m[0].index(word)
            nodes.append((start, start + len(word), name, word))
    if not nodes:
        return []
    starts = np.array([a for a, _ in covered] or [len(text)])
    ends = np.maximum.accumulate([b for _, b in covered] or [len(text)])
    own = np.array([_features(n[3]) for n in nodes], float) @ trained()
    plain = np.array([not _TRACE.search(n[3]) for n in nodes])
    own[plain] = np.where([n[3][0].isupper() for n in nodes], _CAPITALISED, _LOWER)[plain]
    last = np.searchsorted(starts, [n[1] for n in nodes]) - 1  # the last pattern that starts before the word ends
    known = (last >= 0) & (ends[last] > [n[0] for n in nodes])
    own[known] = 1000.0  # certain, whatever the words linked to it look like
    places = [n[0] for n in nodes]
    anchors = {part: bisect_left(places, end) - 1 for part, end in names.items()}  # the address's word
    links, seen = [], {}
    for i, (start, _, name, _) in enumerate(nodes):
        if i and start - nodes[i - 1][1] <= 3:
            links.append((i - 1, i, near))
        links += [(other, i, same) for other in {anchors.get(name, i), seen.get(name, i)} - {i}]
        seen[name] = i
    numbers = {}
    for kind, a, b in found:
        if kind in ("phone", "card"):
            digits = re.sub("[^0-9]", "", text[a:b])
            numbers.update((digits[k : k + _SHARED], bisect_left(places, b) - 1) for k in range(len(digits) - _SHARED + 1))
    if numbers:
        links += [link for link in _number_links(nodes, numbers) if not known[link[1]]]
    private = (marginals(own, links) >= sure) & ~known
    return [("private", nodes[i][0], nodes[i][1]) for i in np.flatnonzero(private)]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document, by place in its whole text.

    Returns doc_id, the number of matches of each pattern (``n_email``, ...),
    ``base_sha256`` over the pattern matches and ``spans`` with these and the model's. Both
    list kind:start:end by kind and start. A null, empty or clean text has no spans;
    repeated rows are each searched alone.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, spans = [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = patterns(text) if _TRACE.search(text) else []
                counts.append([sum(kind == k for k, _, _ in found) for kind in KINDS])
                base = _joined(found)
                hashes.append(hashlib.sha256(base.encode()).hexdigest())
                spans.append(_joined(found + model_spans(text, found)) if _TRACE.search(text) else "")
            numbers = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))]
            columns = [batch.column("doc_id"), *numbers, pa.array(hashes, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    schema = "doc_id bigint, " + "".join(f"n_{k} bigint, " for k in KINDS) + "base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)
