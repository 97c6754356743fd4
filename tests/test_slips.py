"""Matching ids one typing slip apart, against comparing every pair."""

import random

from claimsbook.operators.slips import match_mistyped


def slips(text: str, alphabet: str = "0123") -> set[str]:
    """Everything that one slip makes of a text, and the text."""
    cuts = [(text[:k], text[k:]) for k in range(len(text) + 1)]
    found = {text} | {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    found |= {a + c + b[1:] for a, b in cuts if b for c in alphabet}
    return found | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}


def test_equals_all_pairs(spark):
    draw = random.Random(3)
    known = {"".join(draw.choices("0123", k=6)) for _ in range(60)}
    typed = ["".join(draw.choices("0123", k=draw.randint(4, 8))) for _ in range(400)] + ["", None, "0", None] + sorted(known)
    got = match_mistyped(
        spark.createDataFrame(list(enumerate(typed)), "line int, typed string"),
        spark.createDataFrame([(k,) for k in sorted(known) * 2] + [(None,)], "tax_id string"),
    )
    want = {}
    for line, text in enumerate(typed):
        found = known & slips(text) if text is not None else set()
        want[line] = (text, len(found), min(found) if len(found) == 1 else None)
    assert {r.line: (r.typed, r.candidates, r.tax_id) for r in got.collect()} == want
