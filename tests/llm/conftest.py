"""Documents for brute-force comparisons: rows made up for the tests, and the folder's own odd table."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, doc_key string, size string, tree string, n int"


def made_up_rows() -> list[tuple]:
    """Copies, near copies, NULLs, blank, short and very long texts, stops, other scripts and repeated rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(60)] + ["Über", "ไทย", "日本", "ÉT", "x y"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "\r\n"]) for _ in range(n))
    base = text(120)
    texts = [base, base, base.upper(), base.replace(words[3], "new", 1), None, None, "", " \t\n", "One", "one two", "One two.", "a b c", text(9000)]
    texts += [text(rng.randint(1, 150)) for _ in range(330)]
    rows = [(i * 7 % 1009 + 1, t, None if i % 11 == 0 else f"s{min(i % 9, 3)}", [None, "en", "und", "th"][i % 4], None if i % 5 == 0 else len(t or "")) for i, t in enumerate(texts)]
    rows += [(5000, "alone", "", "en", 5), rows[20], rows[20]]
    return [(*row, "extra", "extra", "extra", 1) for row in rows]


@pytest.fixture(scope="session", params=["made up", "odd"])
def documents(request, spark, data_root, tmp_path_factory):
    """A folder with a table ``documents``, and its rows."""
    folder = f"{data_root}/odd"
    if request.param == "made up":
        folder = str(tmp_path_factory.mktemp("made_up"))
        spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet").collect()
