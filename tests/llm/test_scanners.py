"""Personal data and secrets below are made up for these tests."""

import random
import re
import time
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlink.llm.personal_data import find_personal_data, known_identifiers, luhn
from ledgerlink.llm.secret_scan import THRESHOLDS, find_secrets, known_secrets, random_span, random_spans

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_identifiers(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    tests = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
             "card": lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)), "phone": lambda s: 8 <= len(digits(s)) <= 15}
    return [(kind, m.start(), m.end()) for kind, pattern in zip(tests, (EMAIL, IP, CARD, PHONE))
            for m in re.finditer(pattern, text) if tests[kind](m.group())]


def plain_secrets(text):
    found = [(m.start(), "assign", m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 18]
    return found + [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 16]


PIECES = ["a", "@", ".", "b-c", "_", "%", "+", "1", "25", "256", "0009", " ", "-", "(", ")", "é", "4532015112830366",
          "+1 (222) 555-0100", "x@y.z", "10.0.0.1"]
KEYS = ["token", "PassWord", "secret", "api_key", "apikey", "=", ":", " ", '"', "'", "abcdefghijkl", "AKIA", "ABCDEFGHIJ12345",
        "0123456789abcdef", "f", "ſecret", "é", "."]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_known_identifiers_match_plain_patterns(text):
    assert known_identifiers(text) == plain_identifiers(text)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(KEYS), max_size=12).map("".join))
def test_known_secrets_match_plain_patterns(text):
    assert known_secrets(text) == plain_secrets(text)


def test_patterns_reveal_unseen_identifiers(make_documents):
    seeds = [f"For orders call us +1 222 555 01{i:02d} today" for i in range(12)]
    texts = [*seeds, "For orders call us 222 555 0199 today", "the shelf number 222 555 0199 is empty", None, "", "x" * 200_000]
    rows = {r["doc_id"]: r for r in find_personal_data(make_documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert [tuple(s) for s in rows[12]["found"]] == [("phone", 19, 31)]
    assert all(not rows[i]["found"] for i in rows if i != 12)
    assert [tuple(s) for s in rows[0]["spans"]] == [("phone", 19, 34)]
    assert find_personal_data(make_documents(texts).limit(0)).count() == 0


def test_patterns_reveal_more_identifiers_than_were_known(make_documents):
    call = [f"please call me at {c}222 555 {i:04d} today" for c in ("+1 ", "") for i in range(50)]
    # No known form follows these words, but the numbers revealed above do.
    reach = [f"you can reach us under 222 555 {i:04d} today" for i in range(80)]
    # As many cards as phones: these words reveal neither.
    mixed = [f"it says on file {n} here" for n in (
        *(f"+1 222 555 {i:04d}" for i in range(900, 906)), "4532015112830366", "4111111111111111", "5555555555554444",
        "4012888888881881", "5105105105105100", "4222222222222220", "222 555 0999")]
    texts = call + reach + mixed
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["found"]]
             for r in find_personal_data(make_documents(texts)).collect()}
    assert [found[i] for i in range(50)] == [[]] * 50
    assert [found[50 + i] for i in range(50)] == [[("phone", f"222 555 {i:04d}")] for i in range(50)]
    assert [found[100 + i] for i in range(80)] == [[("phone", f"222 555 {i:04d}")] for i in range(80)]
    assert not any(found[180 + i] for i in range(len(mixed)))


def test_entropy_finds_keys_but_not_words_or_allowed_forms(make_documents):
    key = "q7Zp2LxV9aTn4KcR8wYb3JdM"
    texts = [f"use {key} here", "Donaudampfschifffahrtsgesellschaft", "id 123e4567-e89b-12d3-a456-426614174000",
             "zzzzzzzzzzzzzzzzzzzzzzzzzzz1", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", None, "", key]
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(make_documents(texts)).collect()}
    assert spans == {0: [("entropy", 4, 28)], 1: [], 2: [], 3: [], 4: [], 5: [], 6: [], 7: [("entropy", 0, 24)]}
    assert find_secrets(make_documents(texts).limit(0)).count() == 0


def test_entropy_finds_keys_joined_to_names(make_documents):
    key, groups = "9x7q2m4k8p1z5w3v6b0n", "a8f3-k2m9-p4q7-x1z6-b5n0"
    texts = [f"client_key={key}", f"SIGNING_KEY={key.upper()}", f"sk_live_{key}", f"/v1/{key}/items", f"Client-Id+{key}",
             f"see {groups} inside", f"example_{key}", f"{key}-123e4567-e89b-12d3-a456-426614174000",
             "how-to-bake-bread-in-10-minutes", "REPORT_ITEMS_2024_FINAL_VERSION=3", "1234-5678-9012-3456-7890-1234"]
    spans = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in find_secrets(make_documents(texts)).collect()}
    assert spans == {0: [key], 1: [key.upper()], 2: [key], 3: [key], 4: [texts[4]], 5: [groups], 6: [key], 7: [key],
                     8: [], 9: [], 10: []}


def test_entropy_misses_few_random_keys():
    draw = random.Random(5)
    for alphabet in (ascii_lowercase + digits, ascii_uppercase + digits, ascii_letters + digits + "+/"):
        keys = ["".join(draw.choices(alphabet, k=20)) for _ in range(2000)]
        assert sum(not random_spans(key, THRESHOLDS) for key in keys) < 0.1 * len(keys)


def test_random_span_equals_recounted_windows():
    from collections import Counter
    from math import log2
    text = "aaaaaaaaaaaaaaaaaaaaq7Zp2LxV9aTn4KcR8wYb3JdMbbbbbbbbbbbbbbbbbbbbbbb"
    entropy = lambda w: -sum(c / 20 * log2(c / 20) for c in Counter(w).values())
    good = [i for i in range(len(text) - 19) if entropy(text[i:i + 20]) >= 3.7]
    assert random_span(text, 3.7) == (good[0], good[-1] + 20)


def test_very_long_monotonous_texts_take_seconds(make_documents):
    """Separator lines and lists (made up) whose every character could begin a match."""
    texts = ["=" * 1_000_000, "1- " * 333_333, "+49 30 1234567, " * 60_000, "a=" * 500_000]
    begin = time.monotonic()
    private = {r["doc_id"]: len(r["spans"]) for r in find_personal_data(make_documents(texts)).collect()}
    secret = {r["doc_id"]: len(r["spans"]) for r in find_secrets(make_documents(texts)).collect()}
    assert private == {0: 0, 1: 0, 2: 60_000, 3: 0} and set(secret.values()) == {0}
    assert time.monotonic() - begin < 90
