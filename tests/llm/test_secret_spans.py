"""Secret spans and redaction against plain Python; every secret here is made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from tillroll.llm import secret_scan

ASSIGN = re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
RATIOS = [0.0 if a == b else 1.0 for a in secret_scan.ALPHABET for b in secret_scan.ALPHABET]  # letters that change look random


def known(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def all_spans(text):
    spans = known(text)
    for m in re.finditer(secret_scan.CANDIDATE, text):
        changes = sum(a != b for a, b in zip(m[0], m[0][1:])) / (len(m[0]) - 1)
        if re.search("[A-Za-z]", m[0]) and changes >= (0.5 if len(m[0]) >= 20 and re.search("[0-9]", m[0]) else 2) and not any(
                a < m.end() and m.start() < b for a, _, b in spans[: len(known(text))]):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def redacted(text):
    out, reached = [], 0
    for start, _, end in all_spans(text):
        if start >= reached:
            out += [text[reached:start], "[secret]"]
        reached = max(reached, end)
    return "".join(out) + text[reached:]


def made_up_text(rng):
    pieces = [
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(20, 40))), lambda: "AKIA" + "".join(rng.choices("ABCXYZ019", k=rng.randint(12, 20))),
        lambda: "password" + rng.choice(["=", ": ", ' = "']) + "".join(rng.choices("abcXYZ0189.=", k=rng.randint(3, 40))),
        lambda: "".join(rng.choices("abcXYZ0189+/_-", k=rng.randint(10, 40))), lambda: "aaaaaaaaaaaaaaaaaaaaaaaaaaaa1", lambda: "größe 日本", lambda: "word",
    ]
    return "".join(rng.choice(pieces)() + rng.choice([" ", "\n", "", ", "]) for _ in range(rng.randint(0, 60)))


def test_spans_and_redaction_equal_plain_python(spark):
    rng = random.Random(8)
    texts = ["", "no secrets", *[made_up_text(rng) for _ in range(300)], "é" * 5000 + " token=abcdef0 " + "x " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs, RATIOS)
    rows = secret_scan.redact(found).collect()
    for r in rows:
        assert [(s.start, s.kind, s.end) for s in r.known] == known(texts[r.doc_id])
        assert [(s.start, s.kind, s.end) for s in r.secrets] == all_spans(texts[r.doc_id])
        assert r.text == redacted(texts[r.doc_id])
    assert any(s.kind == 3 for r in rows for s in r.secrets)


def test_many_secrets_in_one_text_end_in_time(spark):
    rng = random.Random(9)
    text = " ".join("".join(rng.choices("0123456789abcdef", k=24)) for _ in range(100_000))
    docs, start = spark.createDataFrame([(1, text)], "doc_id long, text string"), time.monotonic()
    row = secret_scan.redact(secret_scan.find_secrets(docs, RATIOS)).first()
    assert len(row.secrets) == 100_000 and row.text == " ".join(["[secret]"] * 100_000)
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("sample", [40, 4000])
def test_models_tell_random_strings_apart(spark, sample):
    rng = random.Random(10)
    rows = [(i, "".join(rng.choices("0123456789abcdef", k=32)) if i % 2 else "ordinary_identifier of some statement") for i in range(200)]
    ratios = secret_scan.train_models(spark.createDataFrame(rows, "doc_id long, text string"), sample_rows=sample)
    at = lambda a, b: ratios[secret_scan.ALPHABET.index(a) * len(secret_scan.ALPHABET) + secret_scan.ALPHABET.index(b)]
    assert at("0", "f") > 0 > at("i", "d")
