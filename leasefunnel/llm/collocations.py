"""Find phrases whose words belong together, per language.

All phrases of one to a few words are counted once.  Each task sorts and counts
the phrases of its own texts and packs them into runs, which are merged by
range of phrases.  The frequent ones are then kept as streams of counts.  In prefix
order a phrase meets the counts of its beginnings and the phrases that extend it
to the right; in suffix order it meets its endings and left extensions.  Both are
merge joins of sorted streams, and no task looks anything up in a table of all counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasefunnel.session import settle

MOST_WORDS, LEAST_COUNT, COVERED_PERCENT, TOP = 3, 10, 50, 2000
NO_LANGUAGE = "und"
CHUNK_BYTES = 4_000_000  # of one language, counted at once
CAPITALS, SMALL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
STOPS = b".,;:!?\n\x0b\x0c\r"
TO_WORDS = bytes.maketrans(CAPITALS + STOPS, SMALL + b"." * len(STOPS))
SPREAD = np.uint64(0x9E3779B97F4A7C15)
EXACT = "decimal(38,0)"


def phrase_counts(text: bytes, most_words: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct phrases of 1 to ``most_words`` words of a UTF-8 text, their counts, and a number to deal them out by.

    Phrases don't reach over stops.  The empty phrase counts all words.
    """
    marked = text.translate(TO_WORDS).replace(b".", b" . ")
    words = pc.ascii_split_whitespace(pa.array([marked], pa.large_string())).values
    words = words.filter(pc.not_equal(words, "")).dictionary_encode()
    codes, names = words.indices.to_numpy().astype(np.int64), words.dictionary
    stop = pc.index(names, pa.scalar(".", names.type)).as_py()
    is_word = codes != stop
    spread = np.fromiter((zlib.crc32(name) for name in names.cast(pa.large_binary()).to_pylist()), np.uint64, len(names))
    found = [(pa.array([""], pa.large_string()), np.array([is_word.sum()]), np.zeros(1, np.uint64))]
    previous, labels, keys, valid = np.zeros(len(codes), np.int64), None, np.zeros(1, np.uint64), np.ones(len(codes), bool)
    for length in range(1, most_words + 1):
        last = codes[length - 1 :]
        valid = valid[: len(last)] & is_word[length - 1 :]
        pairs = previous[: len(last)] * len(names) + last
        distinct, first, counts = np.unique(pairs[valid], return_inverse=True, return_counts=True)
        if not len(distinct):
            break
        head, tail = distinct // len(names), distinct % len(names)
        ends = names.take(pa.array(tail))
        labels = ends if labels is None else pc.binary_join_element_wise(labels.take(pa.array(head)), ends, pa.scalar(" ", pa.large_string()))
        keys = (keys[head] ^ (keys[head] >> np.uint64(29))) * SPREAD + spread[tail]
        found.append((labels, counts, keys))
        previous = np.zeros(len(last), np.int64)
        previous[valid] = first
    return pa.concat_arrays([f[0] for f in found]), np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])


def _packed(run: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, run.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(run)
    return sink.getvalue().to_pybytes()


def _runs(most_words: int, parts: int):
    def runs_of(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        phrases, counts, keys = phrase_counts(b"\n".join(texts), most_words)
        place = ((keys ^ (keys >> np.uint64(32))) * SPREAD >> np.uint64(33)) % np.uint64(parts)
        order = np.argsort(place, kind="stable")
        present, starts = np.unique(place[order], return_index=True)
        dealt = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
        packed = [_packed(pa.table({"phrase": phrases.take(pa.array(own)), "n": counts[own]})) for own in dealt]
        columns = [pa.array(present.astype(np.int32)), pa.array([lang] * len(packed), pa.string()), pa.array(packed, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "lang", "run"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held: Counter[str] = Counter()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                waiting.setdefault(lang, []).append(text.as_py())
                held[lang] += len(waiting[lang][-1])
                full = [lang] if held[lang] >= CHUNK_BYTES else list(waiting) if held.total() >= 8 * CHUNK_BYTES else []
                for done in full:
                    yield runs_of(done, waiting.pop(done))
                    del held[done]
        while waiting:
            yield runs_of(*waiting.popitem())

    return count


def _merged(least_count: int):
    def merge(part: pa.Table) -> pa.Table:
        """Add up each language's runs of one part; keep the frequent phrases and the number of words."""
        found = []
        for lang in part["lang"].unique().to_pylist():
            own = part["run"].filter(pc.equal(part["lang"], lang))
            runs = pa.concat_tables([pa.ipc.open_stream(run.as_buffer()).read_all() for run in own])
            total = runs.group_by("phrase", use_threads=False).aggregate([("n", "sum")])
            kept = total.filter(pc.or_(pc.greater_equal(total["n_sum"], least_count), pc.equal(total["phrase"], "")))
            found.append(pa.table({"lang": pa.array([lang] * len(kept), pa.string()), "phrase": kept["phrase"].cast(pa.string()), "n": kept["n_sum"]}))
        return pa.concat_tables(found)

    return merge


def frequent_phrases(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Phrases of ``docs`` (``text``, ``lang``) that occur often enough: ``lang``, ``phrase`` and ``n``.

    The empty phrase has the number of all words of its language.  NULL languages are one, named ``und``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    runs = texts.mapInArrow(_runs(most_words, parts), "part int, lang string, run binary")
    return runs.groupBy("part").applyInArrow(_merged(least_count), "lang string, phrase string, n long")


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a² / (left · right), rounded down, in exact numbers."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).cast(EXACT), (left * right).cast(EXACT))


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Phrases of 2 to ``most_words`` words with at least ``least_count`` occurrences, and how firmly they hold together.

    A phrase is as firm as its weakest cut: ``score`` is ``a``² / (``l`` · ``r``) in millionths for its count ``a`` and
    those of the parts before and after the cut.  Phrases that mostly occur inside one longer phrase
    (``covered_percent`` of the time) are left out.  ``n`` is the number of words of the language.  Texts are
    compared in lower case (A to Z only); NULL and empty texts add nothing, repeated rows count each time.
    """
    counts = settle(frequent_phrases(docs, most_words, least_count))
    n_words = F.length("phrase") - F.length(F.translate("phrase", " ", "")) + 1
    streams = counts.where("phrase != ''").select("lang", "phrase", F.col("n").alias("a"), n_words.alias("n_words"))
    beginning = F.expr("substring_index(phrase, ' ', int(n_words) - 1)")
    ending = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    none = F.array().cast("array<bigint>")
    shorter = streams.where("n_words = 1").select("lang", "phrase", "a", none.alias("begins"), none.alias("ends"))
    levels = []
    for length in range(2, most_words + 1):
        longer = streams.where(F.col("n_words") == length).select("lang", "phrase", "a", beginning.alias("head"), ending.alias("tail"))
        by_prefix = shorter.select("lang", F.col("phrase").alias("head"), F.concat("begins", F.array("a")).alias("begins"))
        by_suffix = shorter.select("lang", F.col("phrase").alias("tail"), F.concat(F.array("a"), "ends").alias("ends"))
        shorter = settle(longer.join(by_prefix.hint("merge"), ["lang", "head"]).join(by_suffix.hint("merge"), ["lang", "tail"]))
        levels.append(shorter)
    found = None
    for level, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            extended = longer.select("lang", F.col("head").alias("phrase"), "a").union(longer.select("lang", F.col("tail").alias("phrase"), "a"))
            most = extended.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
            covering = most.select("lang", "phrase", "longer")
            kept = level.join(covering.hint("merge"), ["lang", "phrase"], "left").where(
                F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
            )
            level = kept.select(level.columns)
        found = level if found is None else found.unionByName(level)
    cuts = F.transform(
        F.sequence(F.lit(0), F.size("begins") - 1),
        lambda k: F.struct(_score(F.col("a"), F.get("begins", k), F.get("ends", k)).alias("score"), k.alias("k"), F.get("begins", k).alias("l"), F.get("ends", k).alias("r")),
    )
    words = counts.where("phrase = ''").select("lang", "n")
    return found.withColumn("cut", F.array_min(cuts)).join(F.broadcast(words), "lang").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of each language in the table ``documents``."""
    found = collocations(spark.read.parquet(f"{folder}/documents.parquet"))
    # Each language's phrases are first ranked in as many parts as a shuffle has, so the last ranking sees few of them.
    places = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = found.withColumn("place", F.pmod(F.xxhash64("phrase"), F.lit(places)))
    for within in (["lang", "place"], ["lang"]):
        firmest = Window.partitionBy(*within).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(firmest)).where(F.col("rank") <= TOP)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
