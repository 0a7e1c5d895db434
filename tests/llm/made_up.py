"""Texts made up for the tests: invented words, odd spacing, repetitions, and made-up personal data."""

from __future__ import annotations

import random

ODD = [None, "", " ", "\n\n", "a", "ß", "日本 語　x", "A\x0bB\x0cC\x1cD\x85E\xa0F", "one two three", "x" * 20_000, "=\n" * 3000,
       "<|endoftext|> is ordinary text here", "the cat the cat the cat the cat", "line\nline\n\n \nline \nline"]
#: None of these numbers and addresses belongs to anyone.
PRIVATE = ["ann.b+c@mail.example.com", "a@b", "x@y.z@w.example.org_q@r.example", "10.20.30.40", "1.2.3.4.5.6.7.8", "300.1.1.1",
           "4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111 1111 1111 1111 27", "+1 (202) 555-0143",
           "+49 30 5550 1234.", "+12", "1234567", "@@ @a.b", "%@%.%", "0010.020.030.040", "+1+2 3456 789 0"]
LICENCES = ["MIT License", "the apache\nLICENSE.", "GNU General, Public; License!", "permit license", "MIT-license", "mit licensed",
            "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0", "CC BY-NC 4.0", "mit license mit license"]


def texts(seed: int, n: int = 150, extra: list[str] = ()) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghiéß*$#|<>", k=rng.randint(1, 9))) for _ in range(60)]
    out = list(ODD)
    for _ in range(n):
        parts = [rng.choice(words) if rng.random() > 0.08 or not extra else rng.choice(extra) for _ in range(rng.choice([3, 20, 90, 400]))]
        out.append("".join(p + rng.choice([" ", " ", " ", "\n", "  ", "\t", ", "]) for p in parts))
    return out


def table(spark, rows):
    """The texts with ids from 0, and columns whose names may clash with those of an operator."""
    return spark.createDataFrame([(k, t, None if k % 5 == 0 else "en", "x") for k, t in enumerate(rows)],
                                 "doc_id long, text string, lang string, score string").repartition(3)
