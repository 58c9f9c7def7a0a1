"""Shards, benchmark hits, mixes, counts and personal data equal plain versions of the same definitions, row by row."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from leasefunnel.llm import decontamination, mixing, quality_rules, resharding, sensitive_terms

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
BARE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def rows_of(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_shards_hold_every_row_once_and_are_even(spark, documents):
    folder, rows = documents
    got = resharding.shard_report(spark, folder).collect()
    size = lambda text: len((text or "").encode()) + 1
    want = Counter((r.doc_id, size(r.text), zlib.crc32((r.text or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    slots, held = defaultdict(list), Counter({shard: 0 for shard in range(16)})
    for r in got:
        slots[r.shard].append(r.slot)
        held[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(held) == 16
    assert max(held.values()) - min(held.values()) <= 2 * max(r["size"] for r in got)


def plain_hits(text: str | None, windows: dict[tuple, set]) -> tuple[int, int, list[str]]:
    words = BARE_WORD.findall((text or "").translate(ASCII_LOWER))
    hit, items = set(), set()
    for n in {len(w) for w in windows}:
        for start in range(len(words) - n + 1):
            found = windows.get(tuple(words[start : start + n]))
            if found:
                hit.update(range(start, start + n))
                items |= found
    return len(words), len(hit), sorted(map(str, items))


def test_benchmark_hits(spark, documents):
    _, rows = documents
    # Items made up for the test: passages of the documents, some of few words, one that is repeated, and blank ones.
    rng = random.Random(3)
    texts = [r.text for r in rows if len(BARE_WORD.findall(r.text or "")) > 30]
    items = [(1, None), (2, " .. "), (3, "One"), (3, "two one"), (12, "a b c")]
    for i in range(40):
        words = BARE_WORD.findall(rng.choice(texts))
        start = rng.randrange(len(words) - 12)
        items.append((100 + i, "-".join(words[start : start + rng.choice([3, 13, 14, 25])])))
    items.append((999, items[-1][1]))
    windows = defaultdict(set)
    for item, text in items:
        words = BARE_WORD.findall((text or "").translate(ASCII_LOWER))
        for start in range(max(len(words) - 12, min(len(words), 1))):
            windows[tuple(words[start : start + 13])].add(item)
    docs = spark.createDataFrame([(r.doc_id, r.text, "extra") for r in rows], "doc_id long, text string, item_id string")
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), columns=["doc_id"])
    want = []
    for r in rows:
        n, hit, ids = plain_hits(r.text, windows)
        want.append((r.doc_id, n, hit, ids, hit > 0 and 20 * hit >= n))
    assert any(w[4] for w in want) and not all(w[4] for w in want)
    assert rows_of(found, "doc_id", "n_words", "n_hit", "item_ids", "contaminated") == sorted(want, key=repr)


def test_mix_comes_near_each_target(spark, documents):
    folder, rows = documents
    size = {r.doc_id: len(SPACED_WORD.findall(r.text or "")) for r in rows}
    source = {r.doc_id: r.source for r in rows}
    held, largest = Counter(), Counter()
    for r in rows:
        held[r.source] += size[r.doc_id]
        largest[r.source] = max(largest[r.source], size[r.doc_id])
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(held, key=lambda s: (s is None, s or "")))}
    target, left, free = {}, 1.5 * sum(held.values()), set(held)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * held[s]}
        target |= {s: 2 * held[s] for s in full} if full else share
        left -= sum(2 * held[s] for s in full)
        free = free - full if full else set()
    taken = Counter()
    got = mixing.mix_report(spark, folder).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r.doc_id, size[r.doc_id]) for r in rows)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == held[s] and abs(r.target - target[s]) <= 1e-6 * max(1, target[s])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in held)


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = SPACED_WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if SPACED_WORD.search(line)]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark, documents, data_root):
    folder, rows = documents
    labels = spark.read.parquet(f"{data_root}/odd/labels.parquet")
    judged = quality_rules.judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    want = []
    for r in rows:
        counts = plain_counts(r.text)
        want.append((r.doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows_of(judged, *columns) == sorted(want, key=repr)
    assert judged.where("base_failed AND kept OR kept IS NULL").isEmpty()


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_places(text: str | None) -> list[tuple]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = []
    for order, (kind, (pattern, holds)) in enumerate(forms.items()):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if holds(m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_places_of_personal_data(spark):
    # Addresses and numbers made up for the test, whole and broken, in random order and in other scripts.
    rng = random.Random(8)
    parts = ["a.b@c.de", "a@b", "@x.y", "x@y.z.", "10.0.0.1", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111111111111112",
             "+66 (2) 123-4567", "+1 2", "+123456789012345678", "ไทย", "😀", " ", " ", "-", ".", "0", "x"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500))]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = sensitive_terms.find_personal_data(docs, columns=["doc_id"])
    place = F.transform(F.filter("spans", lambda s: s["kind"] != "term"), lambda s: F.struct(s["kind"], s["start"], s["stop"]))
    got = {r.doc_id: [tuple(p) for p in r.places] for r in found.select("doc_id", place.alias("places")).collect()}
    assert got == {i: plain_places(t) for i, t in enumerate(texts)}
