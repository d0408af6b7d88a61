"""SpotSigs: document fingerprints from the words that follow common words.

Common words such as *the* or *der* are spread evenly over prose and rare in menus, lists,
code and other languages.  The chain of content words after each run of them is a signature.
Where they stay away for longer than a chain, every further word opens a signature too, so
that the signatures cover all content words of every text.  A text's
fingerprint is its set of signatures, and two texts are compared by the Jaccard likeness
of their sets.  The likeness can't exceed the ratio of the set sizes, so the search for
near-duplicates partitions the sets by size and only compares within neighbouring partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import once, stored
from kestrel.llm.components import connected_components

# Frequent words of English, German, French and Spanish that open a signature.
ANCHORS = tuple("""a an and are as at be by for from in is it of on or that the this to was with
    auf das dem den der des die ein eine für ist mit nicht sich und von zu
    au avec dans de des du est et la le les par pas pour que qui sur un une
    con del el en las los no para por se su y""".split())
CHAIN = 3


def signatures(text: Column, anchors: Sequence[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted set of signatures of a whole text, as 64-bit hashes.

    A signature is the next ``chain`` content words after a run of anchors; the beginning
    of a text counts as an anchor, and so does every word that no chain of its stretch
    reaches, up to the next anchor.  Case and everything but letters and digits is ignored.
    A null text, or one without content words, has the empty set."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # Between two runs of anchors lies a stretch of content words.  The possessive ++ reads a
    # run in a loop; a plain + would nest a call for every repetition of "the the the".
    stretches = F.filter(F.split(words, f" (?:(?:{'|'.join(sorted(set(anchors)))}) )++"), lambda s: F.trim(s) != "")

    def chains(between: Column) -> Column:
        # A chain may go on in the next stretches, each of which has at least one word.
        def opened(stretch: Column, i: Column) -> Column:
            ahead = F.trim(F.array_join(F.slice(between, i + 1, chain), " "))
            first = F.array(F.xxhash64(F.substring_index(ahead, " ", chain)))
            own = F.trim(stretch)
            further = once(F.split(ahead, " "), lambda each: F.transform(
                F.sequence(F.lit(chain + 1), F.size(F.split(own, " "))), lambda k: F.xxhash64(F.array_join(F.slice(each, k, chain), " "))))
            return F.when(F.substring_index(own, " ", chain) == own, first).otherwise(F.concat(first, further))

        return F.flatten(F.transform(between, opened))

    return F.array_sort(F.array_distinct(once(stretches, chains)))


def fingerprint(signature_set: Column) -> Column:
    """One digest for a whole set of signatures; equal sets have equal fingerprints."""
    return F.sha2(F.array_join(signature_set, ","), 256)


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets, 1 for two empty ones; 0 without comparing
    them if their sizes alone keep it below ``at_least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)).cast("double")
    return (F.when(large == 0, 1.0).when((small == 0) | (small < at_least * large), 0.0)
            .otherwise(shared / (small + large - shared)))


def _meeting_points(sets: DataFrame, at_least: float) -> DataFrame:
    """``partition, signature, node, size, rank, early``: where each set can meet similar ones.

    Two sets that are alike enough share one of their rarest signatures: of ``size``
    signatures, all but the commonest ``at_least * size`` and one more need a look.  In the
    smaller set of the two (either, if they are equal in size) it is one of still fewer, which
    are marked ``early``, since more of that set must be shared.  A passage that many
    short texts have in common is therefore no meeting point unless the texts are alike.
    Signatures that no other set has come first and lead nowhere, so most texts have no row
    at all.  Similar sets lie in the same size partition or in neighbouring ones; a set also
    visits the partition below its own."""
    entries = sets.select("node", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    shared = entries.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1")
    own = Window.partitionBy("node")
    alone = F.col("size") - F.count("*").over(own)
    ranked = entries.join(shared, "signature").withColumn("rank", alone + F.row_number().over(own.orderBy("sets", "signature")))
    partition = F.floor(F.log(F.col("size").cast("double")) / -math.log(at_least) + 1e-9)
    within = lambda share: F.col("rank") <= F.col("size") - F.ceil(share * F.col("size") - 1e-9) + 1
    return (ranked.where(within(at_least))
            .select(F.explode(F.array(partition, partition - 1)).alias("partition"), "signature", "node", "size", "rank",
                    within(2 * at_least / (1 + at_least)).alias("early")))


def _can_be_alike(a: str, b: str, at_least: float) -> Column:
    """Whether sets that meet at a point can be alike: its rank leaves room for the overlap
    that their sizes ask for, and it comes early in the smaller one."""
    size_a, size_b, rank_a, rank_b = (F.col(f"{side}.{name}") for name in ("size", "rank") for side in (a, b))
    ahead = 1 + F.least(size_a - rank_a, size_b - rank_b)
    return ((ahead >= at_least / (1 + at_least) * (size_a + size_b) - 1e-9)
            & ((F.col(f"{a}.early") & (size_a <= size_b)) | (F.col(f"{b}.early") & (size_b <= size_a))))


def _alike(pairs: DataFrame, sets: DataFrame, at_least: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are alike enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("signatures").alias(f"{name}_set"))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(likeness(F.col("a_set"), F.col("b_set"), at_least) >= at_least).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", at_least: float = 0.8) -> DataFrame:
    """``id_col, component_id`` for every row: the smallest id among all rows reachable over
    links between texts whose likeness is ``at_least`` (below 1) or more, itself included.

    Texts with equal signatures, such as null and empty ones, are one class.  No link is
    lost: sets that meet are first compared with two sets per meeting point, which joins
    large families of copies in a linear number of comparisons, and then with each set
    that is not yet in the same class."""
    marked = stored(docs.select(F.col(id_col).alias("id"), signatures(F.col(text_col)).alias("signatures"))
                    # 128 bits name a set
                    .withColumn("node", F.struct(F.xxhash64("signatures").alias("h1"), F.xxhash64(F.lit(1), "signatures").alias("h2"))), "signatures")
    sets = stored(marked.groupBy("node").agg(F.first("signatures").alias("signatures"), F.min("id").alias("first")), "signature-sets")
    points = stored(_meeting_points(sets, at_least), "meeting-points")
    place = ["partition", "signature"]

    member = F.struct("node", "size", "rank", "early")
    hubs = points.where("early").groupBy(*place).agg(F.array_distinct(F.array(F.min(member), F.max(member))).alias("hubs"))
    to_hubs = (points.alias("a").join(hubs, place).select("a.*", F.explode("hubs").alias("b"))
               .select(F.struct("node", "size", "rank", "early").alias("a"), "b"))
    near_hubs = stored(_alike(to_hubs.where((F.col("a.node") != F.col("b.node")) & _can_be_alike("a", "b", at_least))
                              .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), sets, at_least), "links-to-hubs")
    classes = connected_components(near_hubs)
    classed = points.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (classed.groupBy(*place).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bool_or("early").alias("early"))
             .where("early and low != high"))
    open_points = stored(classed.join(mixed, place, "left_semi"), "open-meeting-points")
    a, b = open_points.where("early").alias("a"), open_points.alias("b")
    left = a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in place]).where(
        (F.col("a.component") != F.col("b.component")) & _can_be_alike("a", "b", at_least))
    others = _alike(left.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")), sets, at_least)

    linked = connected_components(near_hubs.union(others))
    named = sets.select("node", "first").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (marked.select("id", "node").join(named.join(smallest, "component").select("node", "component_id"), "node")
            .select(F.col("id").alias(id_col), "component_id"))
