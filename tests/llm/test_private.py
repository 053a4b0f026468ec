"""Personal data: patterns against the plain expressions, and the model on made-up data."""

from __future__ import annotations

import hashlib
import math
import random
import re

from meterwise.llm.private import EXAMPLES, SURE, _features, fitted, marginals, model_spans, patterns, personal_data, trained

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_patterns_equal_the_plain_expressions():
    r = random.Random(7)
    # Made-up pieces that run into each other in every way.
    pieces = ["a@b.co", "x.y@", "@", "1.2.3.4", ".5", "300.1.1.1", "4111111111111111", "4111 1111-1111 1111", "+1 (449) 555-7462", "+", "é", " ", "-", "7", "..", "@a-b.c.d", "+49", "()"]
    for _ in range(5000):
        text = "".join(r.choices(pieces, k=r.randint(0, 9)))
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert patterns(text) == want, text


def test_long_texts_take_linear_time():
    for text in ("a" * 500_000 + " 1", "1" * 500_000, "a.a@" * 50_000, "1." * 200_000, "+1" * 200_000):
        patterns(text)


def test_model_finds_repeats_and_other_notations(spark):
    # Made-up contact data.
    text = "Write to jo.kim84@mail.test or +1 (449) 555-7462. As jo.kim84 said, version 2.0 of 1999 costs 12. Key AKIA2EXAMPLE77KEY91 é."
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (4, "In 2024 all 12 came.", 0), (None, text, 0)], "doc_id bigint, text string, n_ip int")
    rows = {r.doc_id: r for r in personal_data(docs).collect()}
    spans = [s.split(":") for s in rows[1].spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "jo.kim84@mail.test"), ("phone", "+1 (449) 555-7462"), ("private", "jo.kim84"), ("private", "AKIA2EXAMPLE77KEY91"),
    ]
    assert rows[1].base_sha256 == hashlib.sha256(",".join(":".join(s) for s in spans[:2]).encode()).hexdigest()
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 0, 0, 1)
    empty = hashlib.sha256(b"").hexdigest()
    assert all((rows[i].spans, rows[i].base_sha256, rows[i].n_email) == ("", empty, 0) for i in (2, 3, 4))
    assert personal_data(docs.limit(0)).collect() == []


def private_words(text):
    return [text[a:b] for _, a, b in model_spans(text, patterns(text))]


def test_links_between_similar_words():
    # Made-up people and numbers.
    assert private_words("Ask Bob at bob@x.org. Bob knows.") == ["Bob", "Bob"]
    assert private_words("Jane wrote. Mail jane.doe@x.org, or ring Ms Doe.") == ["Jane", "Doe"]
    assert private_words("Call +1 (449) 555-7462 now. From here dial 1 449 555 7462, 24 hours a day.") == ["1", "449", "555", "7462"]
    assert private_words("Call +14495557462. Again: 449-555-7462!") == ["449-555-7462"]


def test_clean_words_stay():
    # Made-up texts: roles, common words and numbers beside personal data.
    assert private_words("Info: our sales team in May 2024. Write to info@x.org or sales@x.org, a.may@x.org.") == ["May"]
    assert private_words("The cat and the dog. Write to the.cat@x.org.") == []
    assert private_words("Call +1 (449) 555-7462. We sold 449 of 555 items in 2024, 1,000 more than in 1914-1918.") == []
    assert private_words("In 2024, 12 of 100 came at 7:30; see v1.2 and order 4111111111111112.") == []


def test_limit_keeps_out_every_example_that_is_not_private():
    """Each example is judged by a model trained without it."""
    found = {True: 0, False: 0}
    for label in found:
        for word in EXAMPLES[label]:
            rest = {k: [w for w in v if w != word] for k, v in EXAMPLES.items()}
            found[label] += 1 / (1 + math.exp(-sum(f * w for f, w in zip(_features(word.strip("#")), fitted(rest))))) >= SURE
    assert found[False] == 0 and found[True] >= 0.6 * len(EXAMPLES[True])


def test_held_out_words():
    """Words shaped like the examples, but not among them."""
    r = random.Random(2)
    change = lambda w: "".join(r.choice("23456789") if c.isdigit() else c for c in w)
    right = [(sum(f * w for f, w in zip(_features(change(x)), trained())) > 0) == label for label in (True, False) for x in EXAMPLES[label]]
    assert sum(right) / len(right) >= 0.9


def test_messages_are_exact_on_a_tree():
    import itertools

    import numpy as np

    own, links = np.array([2.0, -1.0, 0.3, -2.0]), [(0, 1, 1.5), (1, 2, 0.7), (1, 3, 2.0)]
    weight = {y: math.exp(sum(o for o, v in zip(own, y) if v) + sum(w for i, j, w in links if y[i] == y[j])) for y in itertools.product((0, 1), repeat=4)}
    want = [sum(w for y, w in weight.items() if y[i]) / sum(weight.values()) for i in range(4)]
    assert np.allclose(marginals(own, links, rounds=60), want, atol=1e-6)
