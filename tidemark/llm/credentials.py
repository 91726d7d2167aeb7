"""Finding secrets in texts, with multipart credentials linked across their parts.

Some strings are secrets on their own: assignments to names such as
``password``, access key identifiers, long hexadecimal runs. Others are weak
candidates, since ordinary text has such strings as well: a mixed run of 32 or
more letters and digits, or the address of a service. A weak candidate is
reported only if a complementary part of a credential stands near it: an
identifier or an assigned secret within the same scope of characters.

Everything here is built from DataFrame functions and stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import pick

SCOPE = 256  # characters between the end of one linked part and the start of the other, at most

# The patterns of strong candidates, in the order in which equal starts are listed.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ASSIGNED_LENGTH = 12

# The patterns of weak candidates.
MIXED = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[0-9+/]*[A-Za-z])[A-Za-z0-9+/]{32,}={0,2}"
ENDPOINT = r"""https?://[^\s"'<>]{4,}"""

KINDS = ["assign", "access", "hex", "mixed", "endpoint"]
STRONG = 3  # kinds before this one are secrets on their own
# Strong kinds that complete a weak candidate. A hexadecimal run does not: most are digests.
COMPLETING = [KINDS.index("assign"), KINDS.index("access")]

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_PARTS = "array<struct<kind:int,nth:int,gap:int,size:int,kept:boolean>>"
_BLOCK = 4096  # characters of a text that are masked together


def _parts(text: Column, pattern: str, kind: int) -> Column:
    """The lengths that ``pattern`` cuts a text into: each match and the gap before it.

    Matches do not overlap, so sums of these lengths give their places. An assigned value
    that is too short is not ``kept``.
    """
    def match(m: Column) -> Column:
        kept = F.length(F.regexp_extract(m, ASSIGN, 2)) >= ASSIGNED_LENGTH if kind == 0 else F.lit(True)
        return F.struct(F.length(m).alias("size"), kept.alias("kept"))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), match)
    return F.when(text.rlike(pattern), F.transform(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match")),
        lambda p, i: F.struct(F.lit(kind).alias("kind"), i.alias("nth"), p["gap"].alias("gap"),
                              p["match"]["size"].alias("size"), p["match"]["kept"].alias("kept")))
    ).otherwise(F.expr(f"cast(array() as {_PARTS})"))


def _places(parts: DataFrame) -> DataFrame:
    """``row``, ``start``, ``kind`` and ``end`` of every match: code points, end exclusive."""
    so_far = (Window.partitionBy("row", "kind").orderBy("nth")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far).cast("int")
    return (parts.select("row", F.inline("parts")).withColumn("end", end).filter("kept")
            .select("row", (F.col("end") - F.col("size")).alias("start"), "kind", "end"))


def linked_parts(places: DataFrame) -> DataFrame:
    """The weak candidates among ``places`` that have a complementary part in their scope.

    The interval join compares parts that meet in a cell of ``SCOPE`` characters. A
    cell holds few parts, as each has a least length, so a text full of
    candidates does not multiply them. A weak candidate that overlaps a strong
    one is the same string and is left out.
    """
    def cells(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / SCOPE), F.floor(last / SCOPE)))

    part = F.struct("start", "kind", "end")
    weak = (places.filter(F.col("kind") >= STRONG).select("row", part.alias("part"))
            .withColumn("cell", cells(F.col("part.start") - SCOPE, F.col("part.end") + SCOPE)))
    anchors = (places.filter(F.col("kind") < STRONG).select("row", part.alias("anchor"))
               .withColumn("cell", cells(F.col("anchor.start"), F.col("anchor.end")))
               .groupBy("row", "cell").agg(F.collect_set("anchor").alias("anchors")))
    near = F.exists("anchors", lambda a: a["kind"].isin(COMPLETING)
                    & (a["start"] - F.col("part.end") <= SCOPE) & (F.col("part.start") - a["end"] <= SCOPE))
    same = F.exists("anchors", lambda a: (a["start"] < F.col("part.end"))
                    & (a["end"] > F.col("part.start")))
    return (weak.join(anchors, ["row", "cell"])
            .groupBy("row", "part").agg(F.max(near).alias("near"), F.max(same).alias("same"))
            .filter(F.col("near") & ~F.col("same")).select("row", "part.*"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every whole text: ``doc_id``, ``base`` and ``linked`` spans.

    ``base`` has the strong candidates, ``linked`` the weak ones that complete a
    credential; both are arrays of (start, kind, end) in order, with kinds numbered as in
    ``KINDS``. A null text counts as empty and has none. Rows that repeat give
    equal rows. Each text is searched once; the places of its matches are summed up in
    rows of their own, so that a text full of matches takes time in proportion.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = [ASSIGN, ACCESS, HEX, MIXED, ENDPOINT]
    parts = (pick(docs, "doc_id", "text")
             .select("doc_id", F.monotonically_increasing_id().alias("row"),
                     F.concat(*[_parts(text, p, k) for k, p in enumerate(patterns)]).alias("parts"))
             .checkpoint())
    places = _places(parts.filter(F.size("parts") > 0))
    both = places.filter(F.col("kind") < STRONG).unionByName(linked_parts(places))
    span, strong = F.struct("start", "kind", "end"), F.col("kind") < STRONG
    spans = both.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(strong, span))).alias("base"),
        F.array_sort(F.collect_list(F.when(~strong, span))).alias("linked"))
    none = F.expr(f"cast(array() as {_SPANS})")
    return parts.select("doc_id", "row").join(spans, "row", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("linked", none).alias("linked"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the strong spans and the list of all spans."""
    return found.select("doc_id", *[_count(k).alias(f"n_{KINDS[k]}") for k in range(STRONG)],
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "linked")).alias("spans"))


def secret_runs(found: DataFrame) -> DataFrame:
    """Per ``doc_id`` with secrets its ``runs``: spans with overlapping ones joined, in order.

    Rows that repeat a ``doc_id`` must be of equal texts.
    """
    spans = found.select("doc_id", F.explode(F.concat("base", "linked")).alias("span")).select(
        "doc_id", "span.start", "span.end")
    before = (Window.partitionBy("doc_id").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start") >= F.max("end").over(before), F.lit(True))
    so_far = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (spans.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(so_far))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs")))


def mask_secrets(text: Column, runs: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of each of its ``runs``; null runs change nothing.

    A text is masked in blocks, as cutting pieces out of a long one takes time in
    proportion to their place in it.
    """
    def masked(block: Column, nth: Column) -> Column:
        at = nth * _BLOCK
        inside = F.filter(runs, lambda r: (r["end"] > at) & (r["start"] < at + _BLOCK))
        # What stands before each run in the block, and after the last one.
        ends = F.concat(F.array(at), F.transform(inside, lambda r: r["end"]))
        pieces = F.transform(F.arrays_zip(ends.alias("end"), inside.alias("run")), lambda p, i: F.concat(
            F.substring(block, p["end"] - at + 1,
                        F.greatest(F.coalesce(p["run"]["start"], at + _BLOCK) - p["end"], F.lit(0))),
            F.when(p["run"]["start"] >= at, F.lit(mark)).otherwise(F.lit(""))))
        return F.array_join(pieces, "")
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
    return F.when(runs.isNull(), text).otherwise(F.array_join(F.transform(blocks, masked), ""))
