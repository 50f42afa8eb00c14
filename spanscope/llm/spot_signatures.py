"""Document fingerprints from chains of content words that follow common words.

Common words (articles, prepositions and the like) stand all over natural
text but hardly in navigation, tables or lists. Each of them anchors a
signature: the next content words behind it. The set of these signatures is
the document's fingerprint, and the Jaccard similarity of two sets tells how
alike the texts are. Everything runs in built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscope.llm.storage import stored

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das der die ein eine ist mit nicht und von zu "
    "avec de des du est et la le les pour que qui un une "
    "con del el en los las por se su y"
)

_ANCHOR = f" (?:{'|'.join(dict.fromkeys(ANCHORS.split()))})(?= )"
_CHAIN = r"#(?=((?: #)*+ [^ #]++(?:(?: #)*+ [^ #]++)?))"


def signatures(text: Column) -> Column:
    """The set of a text's signatures as sorted hexadecimal hashes.

    The start of a text, sentence, line or table cell counts as an anchor, so
    every text with a content word has a signature. A chain at the text's end may have one word instead of
    two. Null texts and those without a word have the empty set.
    """
    parts = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "#", " "), r"[.!?:;|\n]", " # ")
    words = F.regexp_replace(F.concat(F.lit(" # "), parts, F.lit(" ")), r"[^\p{L}\p{N}#]+", " ")
    marked = F.regexp_replace(words, _ANCHOR, " #")
    chains = F.array_distinct(F.regexp_extract_all(marked, F.lit(_CHAIN), F.lit(1)))
    return F.sort_array(F.array_distinct(F.transform(chains, lambda chain: F.lpad(F.lower(F.hex(F.xxhash64(chain))), 16, "0"))))


def fingerprint(found: Column) -> Column:
    """Signatures as one string."""
    return F.array_join(found, "")


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike."""
    shared = F.size(F.array_intersect(one, other))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), F.lit(1.0)).otherwise(shared / (F.size(one) + F.size(other) - shared))


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint each text, compare it with its ``edited_text`` and with ``next_text``.

    Returns the input's ``doc_id`` with ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null texts count as empty.
    """
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited_text", F.lit(""))
    found = texts.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(F.encode(edited, "UTF-8"), 256).alias("edited_sha256"),
        signatures(text).alias("own"),
        signatures(edited).alias("edited"),
        signatures(F.col("next_text")).alias("next"),
    )
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def distinct_fingerprints(docs: DataFrame) -> DataFrame:
    """Each different non-empty fingerprint of ``docs`` once: ``set_id`` (its SHA-256) and ``signatures``.

    Any number of copies adds one row, so families of copies cost later steps nothing.
    """
    found = docs.select(signatures(F.col("text")).alias("signatures")).where(F.size("signatures") > 0)
    return found.select(F.sha2(fingerprint(F.col("signatures")), 256).alias("set_id"), "signatures").dropDuplicates(["set_id"])


def members(docs: DataFrame) -> DataFrame:
    """``set_id`` of each document's fingerprint by ``doc_id``; null for documents without a word."""
    name = fingerprint(signatures(F.col("text")))
    return docs.select("doc_id", F.when(name != "", F.sha2(name, 256)).alias("set_id"))


def _rarest(sets: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """The rarest signatures of each set, as many as must include one of any similar set's.

    Two sets with at least ``percent`` likeness differ in so few signatures that
    these parts of both overlap, whatever the order, as long as it is the same for all.
    """
    postings = sets.select("set_id", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    ordered = postings.join(counts, "signature").groupBy("set_id", "size").agg(F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("ordered"))
    needed = F.ceil(F.col("size") * percent / 100 - 1e-9).cast("int")
    return ordered.select("set_id", "size", F.explode(F.slice("ordered.signature", F.lit(1), F.col("size") - needed + 1)).alias("signature"))


def search(docs: DataFrame, queries: DataFrame, percent: int = 80) -> DataFrame:
    """Find the texts of ``docs`` whose fingerprints are similar to those of ``queries``.

    Both have a ``text``. Returns every pair of fingerprints with a Jaccard
    similarity of at least ``percent`` (1 to 99) hundredths: ``query_set``, ``set_id`` and
    ``likeness``. ``members`` tells which documents have a fingerprint. Equal
    fingerprints count as one; texts without a word are similar to none.

    Fingerprints are partitioned by their length, so that similar ones lie in the
    same partition or the next. There, only those that share one of their
    rarest signatures are compared, and only if their lengths allow it.
    """
    if not 1 <= percent <= 99:
        raise ValueError("percent must be from 1 to 99")
    sets, asked = stored(distinct_fingerprints(docs), "fingerprints"), stored(distinct_fingerprints(queries), "queries")
    everything = sets.unionByName(asked).select(F.explode("signatures").alias("signature"))
    counts = stored(everything.groupBy("signature").count(), "signature-counts")
    # Slightly wider than needed, so that rounding never moves similar lengths two partitions apart.
    width = math.log(100 / percent) * (1 + 1e-9)
    part = F.floor(F.log("size") / width)
    index = _rarest(sets, counts, percent).withColumn("part", part)
    probes = _rarest(asked, counts, percent).select(
        F.col("set_id").alias("query_set"), F.col("size").alias("query_size"), "signature", F.explode(F.array(part - 1, part, part + 1)).alias("part")
    )
    fits = F.least("size", "query_size") * 100 >= F.greatest("size", "query_size") * percent
    pairs = index.join(probes, ["part", "signature"]).where(fits).select("query_set", "set_id").distinct()
    compared = pairs.join(sets, "set_id").join(asked.select(F.col("set_id").alias("query_set"), F.col("signatures").alias("query_signatures")), "query_set")
    shared = F.size(F.array_intersect("signatures", "query_signatures"))
    total = F.size("signatures") + F.size("query_signatures") - shared
    return compared.where(shared * 100 >= total * percent).select("query_set", "set_id", likeness(F.col("signatures"), F.col("query_signatures")).alias("likeness"))
