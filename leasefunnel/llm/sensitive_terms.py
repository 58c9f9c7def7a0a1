"""Find personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
A term can reveal one of them as well, if it seldom appears without it.  The
pointwise mutual information of term and entity over the corpus, as a share of
the entity's own information content, says how much: 1 means that the term
stands for the entity.  Terms above a threshold are treated like the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasefunnel.llm.ordering import document_key, packed
from leasefunnel.session import settle_compactly

#: Each kind's form.  Possessive loops and guarded starts find what the plain forms find, in linear time:
#: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+, four dotted numbers, digits with single separators, + and digits.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ANY_FORM = r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9](?:[\x20-]?[0-9]){11}"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
TERM = r"\p{L}{3,}+"
LEAST_TEXTS = 3  # different texts that must show term and entity together
DISCLOSURE = 0.9
RESULTS = ["spans", "safe_text"]
SPANS = "array<struct<start:bigint,rank:int,kind:string,stop:bigint,after:bigint>>"


def _is_valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, r"[^0-9]", "")
    return (
        F.when(kind == "ip", found.rlike(IP_PARTS))
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(F.lit(True))
    )


def _located(texts: DataFrame, forms: list[tuple[str, Column]]) -> DataFrame:
    """Every match of ``forms`` in ``text``: ``kind``, ``rank``, ``found``, ``start`` and ``stop``.

    The pieces between matches give the positions, as running sums of lengths.
    """
    kinds = F.array(
        *[
            F.struct(
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                F.split("text", form, -1).alias("gaps"),
                F.regexp_extract_all("text", form, F.lit(0)).alias("matches"),
            )
            for rank, (kind, form) in enumerate(forms)
        ]
    )
    each = texts.select("doc_key", "text_key", F.inline_outer(kinds)).where(F.size("matches") > 0)
    near = F.transform(
        "matches",
        lambda found, i: F.struct(
            found.alias("found"),
            F.length(F.get("gaps", i)).alias("gap"),
        ),
    )
    rows = each.select("doc_key", "text_key", "rank", "kind", F.posexplode_outer(near).alias("at", "near"))
    so_far = Window.partitionBy("doc_key", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("near.gap") + F.length("near.found")).over(so_far)
    return rows.withColumn("stop", stop).select(
        "doc_key", "text_key", "rank", "kind", "near.found", (F.col("stop") - F.length("near.found")).alias("start"), "stop"
    )


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def revealing_terms(entities: DataFrame, texts: DataFrame, n_texts: int) -> DataFrame:
    """Terms that disclose an entity: one column, ``term``.

    ``entities`` has ``doc_key``, ``text_key`` and ``entity``; ``texts`` has ``doc_key``, ``text_key`` and ``text``.
    Term and entity occur together if one text has both, however far apart; the parts of an address are no terms
    beside it.  Copies of a text count once.

    A term in more texts than ``reach`` allows can't disclose the entity even if it occurs with all of its texts, so
    common words are dropped by their counts before any term is paired with an entity.
    """
    once = entities.select("text_key", "entity").distinct()
    known = settle_compactly(once.groupBy("entity").agg(F.count("*").alias("with_entity")).where(F.col("with_entity") >= LEAST_TEXTS))
    reach = lambda count: 1.001 * F.pow(count, F.lit(DISCLOSURE)) * float(n_texts) ** (1 - DISCLOSURE)
    furthest = known.agg(reach(F.max("with_entity"))).first()[0] or 0.0
    different = texts.select("text_key", "text").dropDuplicates(["text_key"])
    counts = different.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    rare = settle_compactly(counts.where(F.col("with_term").between(LEAST_TEXTS, furthest)))
    first = entities.groupBy("text_key").agg(F.min("doc_key").alias("doc_key"))
    holders = settle_compactly(
        once.join(known, "entity").groupBy("text_key").agg(F.collect_list(F.struct("entity", "with_entity")).alias("entities")).join(first, "text_key")
    )
    held = texts.where(F.col("text").rlike(ANY_FORM)).join(holders.drop("text_key"), "doc_key").dropDuplicates(["doc_key"])
    pairs = held.select("entities", F.explode(_terms(F.regexp_replace("text", FORMS["email"], " "))).alias("term")).join(rare, "term")
    near = pairs.select("term", "with_term", F.inline("entities")).where(F.col("with_term") <= reach(F.col("with_entity")))
    scored = near.groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("both")).where(F.col("both") >= LEAST_TEXTS)
    rarity = F.log(F.lit(float(n_texts)) / F.col("with_entity"))
    information = F.log(F.col("both") * F.lit(float(n_texts)) / (F.col("with_term") * F.col("with_entity")))
    return scored.where(information >= rarity * DISCLOSURE).select("term").distinct()


def find_personal_data(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Return ``columns`` (all if None) of every row of ``docs`` with its ``spans`` of personal data.

    ``docs`` has ``doc_id``, ``text`` and any other columns.

    Each span has ``kind`` (email, ip, card, phone or term), ``start`` and ``stop`` in characters, and ``after``, the
    end of all spans before it; spans are sorted by start.  ``safe_text`` has each span replaced by its kind.
    Terms are matched as whole words in any case, in all documents.  A row without text has no spans.  Rows equal
    in id and text are one document.  Columns of ``docs`` with a result's name are replaced.
    """
    rows = packed(docs, RESULTS, columns).withColumn("doc_key", document_key(F.col("doc_id"), F.col("text")))
    texts = rows.select("doc_key", F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")
    suspects = texts.where(F.col("text").rlike(ANY_FORM)).dropDuplicates(["doc_key"])
    located = _located(suspects, [(kind, F.lit(form)) for kind, form in FORMS.items()])
    found = settle_compactly(located.where(_is_valid(F.col("kind"), F.col("found"))))
    entity = F.concat_ws(":", "kind", F.when(F.col("kind") == "email", F.lower("found")).otherwise(F.regexp_replace("found", r"[\x20()-]", "")))
    n_texts = texts.agg(F.approx_count_distinct("text_key", 0.01)).first()[0]
    revealing = settle_compactly(revealing_terms(found.withColumn("entity", entity), texts, n_texts))
    words = texts.select("doc_key", F.explode(_terms(F.col("text"))).alias("term"))
    told = settle_compactly(
        words.join(revealing, "term", "left_semi").groupBy("doc_key").agg(F.array_join(F.collect_set("term"), "|").alias("terms"))
    )
    form = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("terms"), F.lit(r")(?!\p{L})"))
    telling = texts.join(told, "doc_key").dropDuplicates(["doc_key"])
    spans = found.select("doc_key", "start", "rank", "kind", "stop").union(
        _located(telling, [("term", form)]).select("doc_key", "start", F.lit(len(FORMS)).alias("rank"), "kind", "stop")
    )
    earlier = Window.partitionBy("doc_key").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    listed = (
        spans.withColumn("after", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
        .groupBy("doc_key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "stop", "after"))).alias("spans"))
    )
    text = F.col("text")
    masked = F.transform(
        "spans",
        lambda s: F.when(s["start"] >= s["after"], F.concat(F.substring(text, s["after"].cast("int") + 1, (s["start"] - s["after"]).cast("int")), F.lit("["), s["kind"], F.lit("]"))).otherwise(""),
    )
    end = F.array_max(F.transform("spans", lambda s: s["stop"])).cast("int")
    safe = F.concat(F.array_join(masked, ""), F.substring(text, end + 1, F.length(text)))
    return rows.drop("doc_id").join(listed, "doc_key", "left").select(
        "row.*", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"), F.when(F.col("spans").isNull(), text).otherwise(safe).alias("safe_text")
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of the table ``documents``: counts by form, and all places."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), columns=["doc_id"])
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
    by_form = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *[_count(kind) for kind in FORMS],
        F.sha2(F.array_join(F.transform(by_form, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
