"""Every operator against hand-worked or brute-force results. All texts, pages and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import itertools
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from leasefunnel.llm import decontamination, html_text, line_dedup, mixing, near_duplicates, quality_rules, resharding, sensitive_terms, token_counts, warc_chunks
from leasefunnel.operators.components import connected_components

DOCS = "doc_id long, text string, source string, doc_key string, size string"
rng = random.Random(3)
VOCABULARY = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs, an empty and a long text, repeated rows, and extra columns with working names."""
    base = prose(200, 1)
    near = base.replace(base.split()[100], "changed", 1)
    rows = [(1, base, "a"), (2, base, "a"), (3, near, None), (4, None, "a"), (5, "", "b"), (6, "one two", "b"), (6, "one two", "b"), (None, prose(80, 2), "b"), (8, prose(20000, 3), "a")]
    rows += [(i, prose(60 + i, i), "a" if i % 3 else "c") for i in range(10, 60)]
    return spark.createDataFrame([(*r, "extra", "extra") for r in rows], DOCS)


def test_page_text_leaves_out_furniture():
    page = (
        '<head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">Accept</div>'
        "<article><h1>Head &amp; line</h1><p>First\n  <b>bo</b>ld.<p>Short.<script>var a='</p>';</script><aside>Side</aside>"
        '<div class="ad">Buy</div><p>Last.</p><div id="comments"><p>Nice!</p></div></article><footer>End</footer></body>'
    )
    assert html_text.main_text(page) == "Head & line First bold. Short. Last."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    plain = "<div>Menu</div>" + "<p></p>" * 4 + f"<p>{'word ' * 40}</p><p>{'text ' * 40}</p>"
    assert html_text.main_text(plain) == " ".join(["word"] * 40 + ["text"] * 40)


def test_main_text_beside_article_teasers():
    body = [prose(40, i) for i in range(6)]
    teasers = "".join(f'<article><h3><a href="/{i}">More {i}</a></h3><p>{prose(12, 20 + i)}</p></article>' for i in range(4))
    page = f"<body><div>{''.join(f'<p>{p}</p>' for p in body)}</div>{{}}</body>"
    assert html_text.main_text(page.format(teasers)) == html_text.main_text(page.format("")) == " ".join(body)
    adverts = '<div class="ad">Buy</div>' * 5
    assert html_text.main_text(f"<article><h1>News</h1><p>{body[0]}</p>{adverts}<p>End.</p></article>") == f"News {body[0]} End."


@pytest.mark.parametrize(
    "page",
    [
        '<ul><li class="menu-item">A<li class="menu-item">B</ul><article><p>{}</article>',
        '<body><div class="ad">Buy<article><p>{}</p></article></body>',
        '<body><div><div class="ad">Buy<p>{}</p></div></body>',
        "<body><form><nav>Home</nav><div><p>{}</p></div></form></body>",
        '<table><tr><td class="menu">Home<td><p>{}</table>',
    ],
)
def test_page_text_goes_on_after_furniture(page):
    assert html_text.main_text(page.format(prose(60, 4))) == prose(60, 4)


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é\r\n\r\n" + "x" * 5000
    pages = [(1, "http://a", big), (2, None, big), (3, "http://c", None), (4, "http://d e", "small"), (5, "http://e", "small"), (None, "u", "y")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    archives = warc_chunks.write_archives(table, folder)
    chunks = warc_chunks.read_chunks(archives, folder, chunk_bytes=700)
    found = {r.page_id: r for r in warc_chunks.archived_payloads(chunks).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert (found[1].record_type, found[1].refers_to, found[2].record_type) == ("revisit", 2, "response")
    parts = chunks.where("page_id = 2").orderBy("chunk").collect()
    assert len(parts) > 7 and b"".join(p.data for p in parts) == big.encode() and max(p.n_bytes for p in parts) <= 700


def test_archives_may_lie_where_spark_writes(tmp_path):
    for scheme in ("s3a", "s3n", "s3"):
        store, path = warc_chunks.shared_store(f"{scheme}://bucket/archives?region=eu-west-1")
        assert store.type_name == "s3" and path == "bucket/archives"
    assert warc_chunks.shared_store(f"file://{tmp_path}")[1] == str(tmp_path)


def test_cheapest_transfers_move_only_the_surplus():
    sizes, capacities = [50, 0, 10, 40], [25, 25, 25, 25]
    flow = resharding.cheapest_transfers(sizes, capacities)
    assert sum(n for (i, j), n in flow.items() if i != j) == 40
    assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(4)] == sizes


def test_shards_are_even_and_slots_gapless(spark, docs, tmp_path):
    placed = resharding.reshard(docs.where("doc_id IS NULL OR doc_id != 8"), resharding.arrival_shard(4), shards=4)
    rows = placed.collect()
    shards = {k: sorted(g) for k, g in itertools.groupby(sorted((r.shard, r.slot) for r in rows), lambda x: x[0])}
    assert len(rows) == docs.count() - 1 and all([s for _, s in g] == list(range(len(g))) for g in shards.values())
    totals = [sum(r["size"] for r in rows if r.shard == k) for k in range(4)]
    assert max(totals) - min(totals) <= 2 * max(r["size"] for r in rows)
    affected = resharding.rewrite_affected_shards(placed, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == sum(r.shard in affected for r in rows)


def test_moved_documents_come_from_new_shard_files(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = resharding.shard_report(spark, str(tmp_path))
    texts = sorted(zlib.crc32((r.text or "").encode()) for r in docs.collect())
    rows = report.collect()
    assert sorted(r.text_crc32 for r in rows) == texts
    written = {int(found[1]) for name in report.inputFiles() if (found := re.search("/shards/.*/shard=([0-9]+)/", name))}
    assert written and written >= {r.shard for r in rows if r.shard != r.old_shard}


def test_benchmark_passages(spark, docs):
    words = prose(200, 1).split()
    benchmark = spark.createDataFrame([(7, " ".join(words[50:70]).upper()), (8, "ONE, two"), (9, None), (10, "É " * 13)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert (found[1].n_hit, found[1].item_ids, found[1].contaminated) == (20, ["7"], True)
    assert (found[6].n_hit, found[6].item_ids) == (2, ["8"]) and found[4].n_words == 0 and not found[10].contaminated
    assert decontamination.uncontaminated(docs, benchmark.where("false")).count() == docs.count()


def test_unigram_counts_equal_brute_force():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -4.0, "aba": -5.5, "bb": -6.0}
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)]

    def best(word: str) -> tuple[float, int]:
        ends = [(best(word[i:]), word[:i]) for i in range(1, len(word) + 1) if word[:i] in scores]
        return max(((s + scores[p], n - 1) for (s, n), p in ends), default=(0.0, 0))

    counts = token_counts.terminal_counts(words, token_counts.vocabulary_trie(scores), -20.0)
    assert counts == {w: -best(w)[1] for w in words}
    assert token_counts.terminal_counts(["é"], {}, -20.0) == {"é": 2}


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs.where("doc_id IS NULL OR doc_id != 8")).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert own[0].target <= 2 * own[0].source_size and all(r.taken <= 2 * r["size"] for r in own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns


def test_repeated_passages(spark):
    passage = prose(60, 5) + "."
    rows = [(1, f"Start.\n{passage}\nEnd."), (2, f"Other.\n{passage}\nStop."), (3, "Short line."), (4, "Short line."), (5, None), (6, "")]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not found[1].removed and not found[4].removed and found[5].clean_text is None
    start, stop, n_words = found[2].removed[0]
    assert rows[1][1][start:stop].strip() == passage and n_words == 60 and found[2].clean_text == "Other.\nStop."


def test_quality_rules_learn_the_labels(spark):
    rows = [(i, prose(100, i) if i % 4 else " ".join(w + "###" for w in prose(100, i).split())) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "a b c " * 40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 160)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(judged[i].kept == (i % 4 > 0) for i in range(160, 240))
    assert judged[900].base_failed and judged[901].n_repeat_words == 120
    assert quality_rules.judge_quality(docs, labels.where("false")).where("kept").count() == 240


def test_components_of_a_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(links).where("component != 0").count() == 0
    assert connected_components(links.where("false")).count() == 0


def test_near_duplicates(docs):
    found = {r.doc_id: r for r in near_duplicates.duplicate_groups(docs).collect()}
    assert [found[i].component_id for i in (1, 2, 3)] == [1, 1, 1] and not found[3].kept
    assert found[4].kept and found[5].kept and found[None].kept and found[10].component_id == 10
    assert near_duplicates.without_near_duplicates(docs).count() == docs.count() - 3
    assert near_duplicates.duplicate_groups(docs.where("false")).count() == 0


def test_similar_sets_are_found_behind_an_unlike_leader(spark):
    # Made-up minima: 1, 2, 4 and 5 share a bucket with the smaller 0 and 3 by chance; 1 is like 2, and 4 like 5.
    kinds = [b"a" * 160, b"b" * 160, b"b" * 140 + b"x" * 20, b"c" * 160, b"d" * 160, b"d" * 130 + b"y" * 30]
    nodes = spark.createDataFrame([(bytes([i]), [7, 100 + i], m) for i, m in enumerate(kinds)], "node binary, bands array<long>, minima binary")
    found = {(r.node[0], r.component[0]) for r in near_duplicates.loose_clusters(nodes).collect()}
    assert found == {(1, 1), (2, 1), (4, 4), (5, 4)}


def test_pairs_behind_unlike_leaders_are_found(spark):
    # Made-up minima: each pair agrees in 80 to 85% of them and shares ten buckets, all led by a set unlike both.
    numbers, rows = random.Random(11), []
    for pair in range(300):
        leader, one = numbers.randbytes(160), numbers.randbytes(160)
        changed = set(numbers.sample(range(160), 24 + pair % 9))
        other = bytes(b ^ 1 if i in changed else b for i, b in enumerate(one))
        buckets = list(range(10 * pair, 10 * pair + 10))
        rows += [(bytes([kind]) + pair.to_bytes(2), buckets, minima) for kind, minima in enumerate((leader, one, other))]
    nodes = spark.createDataFrame(rows, "node binary, bands array<long>, minima binary")
    found = {bytes(r.node): bytes(r.component) for r in near_duplicates.loose_clusters(nodes).collect()}
    pairs = [[bytes([kind]) + pair.to_bytes(2) for kind in (1, 2)] for pair in range(300)]
    assert [found.get(a) == found.get(b) == a for a, b in pairs] == [True] * 300


def test_large_groups_are_compared_in_blocks(spark):
    base = prose(300, 9).split()
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(290)]
    groups = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert groups.where("component_id = 0").count() == 290


def test_personal_data_and_what_reveals_it(spark):
    rows = [(i, f"{prose(30, i)} thunderbird writes from jo@mail.example.com {prose(30, i + 50)}") for i in range(5)]
    rows += [(10 + i, prose(50, 100 + i)) for i in range(40)]
    rows += [(60, "call +1 (555) 555-0100, pay 4111 1111 1111 1111 at 10.0.0.1 not 10.0.0.999"), (61, "ask Thunderbird"), (62, None), (63, "1" * 50000)]
    found = {r.doc_id: r for r in sensitive_terms.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[60].safe_text == "call [phone], pay [card] at [ip] not 10.0.0.999"
    assert found[61].safe_text == "ask [term]" and found[62].spans == [] and found[63].spans == [] and not found[20].spans


def test_terms_far_from_what_they_reveal(spark):
    # Made-up letters: a name at the head, an address in the signature, and more than a page between them.
    rows = [(i, f"Thunderbird greets you. {prose(300, i)} 12 {prose(300, i + 50)} jo@mail.example.com") for i in range(4)]
    rows += [(10 + i, prose(600, 100 + i)) for i in range(40)] + [(61, "ask Thunderbird")]
    found = sensitive_terms.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("doc_id = 61").first().safe_text == "ask [term]"
