import random
import re

from ledgerlink.llm.license_scan import find_license_text, license_labels

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def shares(text, wording):
    """Start, end and share of a wording's words for every block of its length."""
    w, t = words(text), words(wording)
    for start in range(max(1, len(w) - len(t) + 1) if w and t else 0):
        block = w[start:start + len(t)]
        yield start, start + len(block), len(set(block) & set(t)) / len(set(t)), block == t


def brute_force(text, phrases, notices, least):
    found = [(label, True, a, b, 1.0) for label, wording in phrases for a, b, _, same in shares(text, wording) if same]
    for label, wording in notices:
        best = None
        for a, b, share, _ in shares(text, wording):
            if share >= least - 1e-12:
                if best and a < best[3]:
                    best = best if best[4] >= share else (label, False, a, b, share)
                else:
                    found += [best] if best else []
                    best = (label, False, a, b, share)
        found += [best] if best else []
    return sorted(found, key=lambda b: (b[2], b[3], b[0]))


def found(documents, *args, **options):
    return {r["doc_id"]: (r["n_words"], sorted([tuple(b[k] for k in ("label", "phrase", "start", "end", "shared")) for b in r["blocks"]],
                                               key=lambda b: (b[2], b[3], b[0])))
            for r in find_license_text(documents, *args, **options).collect()}


def test_finds_every_block_that_brute_force_finds(make_documents):
    draw = random.Random(11)
    text = lambda n: " ".join(draw.choice("Aa b c dd e f é gg h 1".split()) for _ in range(n))
    phrases = [("p", "a b"), ("q", "b c b"), ("never", "...")]
    notices = [(f"n{i}", text(n)) for i, n in enumerate([1, 4, 7, 10, 15])]
    texts = [text(n) for n in [0, 1, 2, 3, 5, 8, 14, 15, 16, 60, 400, 2500]] + [None, "", "?", notices[4][1], notices[4][1], "b c b c b, a-b"]
    for share in (0.8, 0.5, 1.0):
        result = found(make_documents(texts), phrases, notices, share=share)
        for i, t in enumerate(texts):
            assert result[i] == (len(words(t)), brute_force(t, phrases, notices, share)), (share, i)


def test_names_licenses_and_leaves_other_text_alone(make_documents):
    filler = "Plain words about nothing in particular, with a license to roam and permission to stay. " * 30
    texts = [filler + "Released under the MIT License. " + filler, "Licensed under the GNU Lesser General Public License, version 3.",
             "This is licensed under the GNU General Public License v. 3", "Licensed under CC BY-NC 4.0.", filler, None,
             "Permission is hereby granted, free of charge, to anybody obtaining a copy of this software and associated documentation "
             "files, to deal in this software without any restriction, including the rights to use, copy, modify, merge, publish, "
             "distribute, sublicense, and sell copies of the software"]
    labelled = find_license_text(make_documents(texts))
    labels = {r["doc_id"]: r["labels"] for r in labelled.select("doc_id", license_labels(labelled["blocks"]).alias("labels")).collect()}
    assert [labels[i] for i in range(7)] == [["mit"], ["lgpl-3"], ["gpl-3"], ["cc-by-nc"], [], [], ["mit"]]
    assert find_license_text(make_documents(texts).limit(0)).count() == 0
